"""Generic distributed DataFrame operators that do not depend on any specific table."""
