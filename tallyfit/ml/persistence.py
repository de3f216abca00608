"""Helpers for declaring Params and persisting stages whose only state is their Params.

The files follow Spark ML's metadata layout, so ``Pipeline`` and ``PipelineModel`` load these stages
like any other. Unlike Spark's default writer and reader, these do not launch a job for the single
line of JSON, which matters when a streaming query saves its model after every micro-batch.
"""

import json
import time
from collections.abc import Callable

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from tallyfit.sources.storage import exists, read_text, write_text

METADATA_FILE = "metadata/part-00000"


def param(name: str, doc: str, converter: Callable) -> Param:
    """Declare a Param in a class body."""
    return Param(Params._dummy(), name, doc, converter)


def _qualified_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


class ParamsWriter(MLWriter):
    """Saves a stage's class, uid and Params. Floats round-trip exactly."""

    def __init__(self, stage: Params):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        if exists(self.sparkSession, path):
            raise FileExistsError(
                f"{path} exists; use write().overwrite().save() to replace it"
            )
        stage = self.stage
        param_map = self.stage.extractParamMap()
        metadata = {
            "class": _qualified_class_name(type(stage)),
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {
                p.name: value for p, value in param_map.items() if stage.isSet(p)
            },
            "defaultParamMap": {
                p.name: value for p, value in param_map.items() if not stage.isSet(p)
            },
        }
        write_text(self.sparkSession, f"{path}/{METADATA_FILE}", json.dumps(metadata))


class ParamsReader(MLReader):
    """Loads a stage saved by :class:`ParamsWriter`."""

    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str):
        metadata = json.loads(read_text(self.sparkSession, f"{path}/{METADATA_FILE}"))
        if metadata["class"] != _qualified_class_name(self.kind):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self.kind.__name__}"
            )
        stage = self.kind()._resetUid(metadata["uid"])
        return stage._setDefault(**metadata["defaultParamMap"])._set(
            **metadata["paramMap"]
        )


class SavedAsParams(Params, MLReadable, MLWritable):
    """Mixin for stages that accept Params as keyword arguments and persist them."""

    def setParams(self, **kwargs):
        """Set Params by name and return the stage."""
        unknown_params = sorted(name for name in kwargs if not self.hasParam(name))
        if unknown_params:
            raise TypeError(
                f"{type(self).__name__} has no setting named {', '.join(unknown_params)}"
            )
        return self._set(**kwargs)

    def write(self) -> MLWriter:
        return ParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ParamsReader(cls)
