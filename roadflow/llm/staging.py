"""Stage intermediate tables in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import configure, shared_folder

_ARROW_BATCH_BYTES = 4 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and limit the Arrow batches sent to Python tasks by bytes as well as rows."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )
    return spark


class ScratchSpace:
    """Context manager for a temporary staging directory under the shared folder, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def new_folder(self) -> str:
        """Return a unique, unused path in the scratch space."""
        return f"{self._folder}/{uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as compressed Parquet and return a DataFrame that reads it back.

        Also used to stage aggregates before joining them back to their source rows: Spark only splits a skewed
        join key if both sides come directly from a shuffle.
        """
        path = self.new_folder()
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(path)
