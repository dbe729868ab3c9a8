"""Base class for this package's fitted ``pyspark.ml`` stages, which store their fitted state in DataFrames."""

from __future__ import annotations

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
from pyspark.sql import DataFrame

from lacuna.sources.tables import read_table, write_tables


class TableModel(Model, MLReadable, MLWritable):
    """Model with standard MLlib persistence, alone or in a ``PipelineModel``. Its ``tables`` are stored as Parquet."""

    def __init__(self, **tables: DataFrame) -> None:
        super().__init__()
        self.tables = tables

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _TableModelReader(cls)


class _TableModelWriter(MLWriter):
    def __init__(self, model: TableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        write_tables(self.sparkSession, self.model.tables, path)
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"tables": list(self.model.tables)}
        )


class _TableModelReader(MLReader):
    def __init__(self, model_type: type[TableModel]) -> None:
        super().__init__()
        self.model_type = model_type

    def load(self, path: str) -> TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.model_type(
            **{
                name: read_table(self.sparkSession, path, name)
                for name in metadata["tables"]
            }
        )
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
