"""Birth record lookup for the patients in a batch, avoiding a full document scan per batch."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from sproutline.operators.sizing import estimate_size_bytes, split_bytes
from sproutline.plans.records import birth_records
from sproutline.schemas import PATIENT_ID
from sproutline.sources.stored import VersionedTable


class BirthIndex:
    """Birth records indexed by patient. Large inputs are written to a bucketed table, once per set of input files."""

    def __init__(self, documents: DataFrame, folder: str):
        self._births = birth_records(documents)
        self._folder = folder

    def covering(self, df: DataFrame) -> DataFrame:
        """Return the birth records of all known patients in ``df``. The result may include other patients."""
        return self._births if self._table is None else self._table.read(only=df)

    @cached_property
    def _table(self) -> VersionedTable | None:
        spark = self._births.sparkSession
        size_bytes = estimate_size_bytes(self._births)
        input_files = self._births._jdf.inputFiles()
        if size_bytes <= split_bytes(spark) or not len(input_files):
            return None
        # Hash the file paths in the JVM, since there may be millions of them.
        paths_hash = (
            spark._jvm.scala.Predef.genericWrapArray(input_files).toSet().hashCode()
        )
        table = VersionedTable(
            spark,
            f"{self._folder}/births/{size_bytes}_{paths_hash}",
            self._births.schema,
            [PATIENT_ID],
        )
        table.at(0).write(self._births)
        return table
