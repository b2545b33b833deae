"""Reader for a corpus directory with the tables `documents`, `labels`, `benchmark` and `pages`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.state.folders import Folder

# Tokenization and near-duplicate detection settings.
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    path: str

    def read(self, table_name: str) -> DataFrame:
        return (Folder(self.spark, str(self.path)) / f"{table_name}.parquet").read()

    def signature(self, table_name: str) -> int:
        """Hash a table's file paths, sizes and modification times without reading data columns."""
        metadata_cols = [
            f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
        ]
        file_hashes_df = (
            self.read(table_name)
            .select(F.xxhash64(*metadata_cols).alias("file"))
            .distinct()
        )
        return file_hashes_df.agg(F.bit_xor("file")).first()[0] or 0

    def test_items(self) -> DataFrame:
        """Return the benchmark items, with the full text in `question` and a null `answer`."""
        null_answer = F.lit(None).cast("string").alias("answer")
        return self.read("benchmark").select(
            "item_id", F.col("text").alias("question"), null_answer
        )
