"""Word embedding pipeline stages. Vectors are stored in a DataFrame to scale to any vocabulary."""

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed, HasStepSize
from pyspark.ml.util import MLReader, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfit.ml.persistence import ParamsReader, ParamsWriter, SavedAsParams, param
from tallyfit.operators.dictionary import Dictionary
from tallyfit.operators.text import ID, TOKENS
from tallyfit.operators.word_vectors import (
    SkipGramOptions,
    embed_documents,
    train_word_vectors,
    build_vector_dictionary,
)
from tallyfit.sources.tables import materialize


class SkipGramParams(SavedAsParams, HasInputCol, HasOutputCol, HasSeed, HasStepSize):
    """Params shared by :class:`SkipGram` and :class:`WordVectorModel`."""

    vectorSize = param("vectorSize", "components per word", TypeConverters.toInt)
    windowSize = param(
        "windowSize", "context words on each side, at most", TypeConverters.toInt
    )
    minCount = param(
        "minCount", "occurrences that earn a word a vector", TypeConverters.toInt
    )
    numShards = param(
        "numShards", "tasks that train side by side, at least", TypeConverters.toInt
    )
    numPhases = param(
        "numPhases", "times that shards pool vectors, at least", TypeConverters.toInt
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            inputCol=TOKENS,
            outputCol="features",
            vectorSize=SkipGramOptions.size,
            windowSize=SkipGramOptions.window,
            minCount=SkipGramOptions.min_count,
            numShards=SkipGramOptions.shards,
            numPhases=SkipGramOptions.phases,
            stepSize=SkipGramOptions.rate,
            seed=SkipGramOptions.seed,
        )


class WordVectorModel(Model, SkipGramParams):
    """Replaces a token column with its mean word vector. Unknown tokens count as zero vectors."""

    def __init__(self, vectors: DataFrame | None = None, **kwargs):
        super().__init__()
        self.setParams(**kwargs)
        self.vectors = vectors
        self._dictionary: Dictionary | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector_size = self.getOrDefault("vectorSize")
        output_col = self.getOutputCol()
        self._dictionary = self._dictionary or build_vector_dictionary(
            self.vectors, vector_size
        )
        keep_cols = [
            name
            for name in dataset.columns
            if name not in (self.getInputCol(), output_col)
        ]
        tokenized_df = dataset.withColumnRenamed(self.getInputCol(), TOKENS)
        embedded_df = embed_documents(
            tokenized_df, self._dictionary, vector_size, keep_cols, output_col
        )
        vectors_df = embedded_df.withColumn(
            output_col, array_to_vector(col(output_col))
        )
        return vectors_df.withMetadata(
            output_col, {"ml_attr": {"num_attrs": vector_size}}
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(ParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.stage.vectors.write.parquet(f"{path}/data")


class _ModelReader(ParamsReader):
    def load(self, path: str) -> WordVectorModel:
        model = super().load(path)
        model.vectors = self.sparkSession.read.parquet(f"{path}/data")
        return model


class SkipGram(Estimator, SkipGramParams):
    """Fits a :class:`WordVectorModel` in a single pass over a token column.

    Training is deterministic: the same rows and Params produce the same vectors on any cluster.
    If an ``id`` column is present, it is used to distribute duplicate texts across shards.
    """

    def __init__(self, **kwargs):
        super().__init__()
        self.setParams(**kwargs)

    def _fit(self, dataset: DataFrame) -> WordVectorModel:
        for name in (
            "vectorSize",
            "windowSize",
            "minCount",
            "numShards",
            "numPhases",
            "stepSize",
        ):
            if not 0 < (value := self.getOrDefault(name)) < math.inf:
                raise ValueError(f"{name} must be positive and finite, got {value}")
        options = SkipGramOptions(
            size=self.getOrDefault("vectorSize"),
            window=self.getOrDefault("windowSize"),
            min_count=self.getOrDefault("minCount"),
            rate=self.getStepSize(),
            seed=self.getSeed(),
            shards=self.getOrDefault("numShards"),
            phases=self.getOrDefault("numPhases"),
        )
        id_cols = [ID] if ID in dataset.columns else []
        tokenized_df = dataset.select(col(self.getInputCol()).alias(TOKENS), *id_cols)
        vectors_df = materialize(
            train_word_vectors(tokenized_df, options), "word-vectors"
        )
        return self._copyValues(WordVectorModel(vectors_df))
