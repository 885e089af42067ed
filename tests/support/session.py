"""SparkSession setup for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

from cupel.settings import session_builder
from cupel.sources.scratch import CHECKPOINT_DIR_KEY


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session that retries a failed task once, as a cluster does after executor loss."""
    spark = (
        session_builder("tests")
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    # Disable checksum files, which would account for a quarter of the cost of each small write.
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    file_system.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)
    if spark.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark
