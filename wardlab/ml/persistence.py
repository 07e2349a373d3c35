"""Persistence for Spark ML models whose fitted state is a DataFrame and may not fit in driver memory."""

from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from wardlab.plans.storage import Measured, measure


class TableModel(Model, MLWritable, MLReadable):
    """A model that is saved in Spark ML's layout: its params in `metadata`, and its `table` as Parquet in `data`."""

    def __init__(self, table: Measured):
        super().__init__()
        self.table = table

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _TableReader(cls)


class _TableWriter(MLWriter):
    def __init__(self, model: TableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        """Save the model, writing the metadata last so that an interrupted save cannot be loaded."""
        self.model.table.rows.write.parquet(f"{path}/data")
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)


class _TableReader(MLReader):
    def __init__(self, model_class: type[TableModel]):
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> TableModel:
        class_name = f"{self.model_class.__module__}.{self.model_class.__name__}"
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession, class_name)
        model = self.model_class(
            measure(self.sparkSession.read.parquet(f"{path}/data"))
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
