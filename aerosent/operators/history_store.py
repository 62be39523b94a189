"""History tables that later exports bring up to date.

An export adds posts, corrects some and repeats others.  Its rows of a post
replace all stored rows of that post.  Each load lands the export's own rows and
moves the totals by the difference they make, so a load costs what the export
holds and the posts it touches, not another count of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosent.functions import is_label
from aerosent.operators.history import SENTIMENT_COLUMNS
from aerosent.streaming.sinks import BATCH_COL, SnapshotTable, batch_folder

FACT_SCHEMA = "post_id bigint, airline string, sentiment string, negativereason string"


class HistoryStore:
    """The facts and their two totals below one folder; one writer at a time.

    A load counts once its last table is written.  A load that failed before
    that is written anew by the next one, and readers don't see it.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.sentiments = SnapshotTable(f"{self.path}/total_sentiments")
        self.reasons = SnapshotTable(f"{self.path}/total_negativereasons")

    def _facts(self, spark: SparkSession) -> DataFrame:
        """The rows of all finished loads, with their load's number; those replaced by later ones included."""
        done = self.reasons.last_batch(spark)
        if done is None:
            return spark.createDataFrame([], f"{FACT_SCHEMA}, {BATCH_COL} int")
        return spark.read.option("basePath", f"{self.path}/data_airline") \
            .parquet(*[batch_folder(f"{self.path}/data_airline", i) for i in range(done + 1)])

    def facts(self, spark: SparkSession) -> DataFrame:
        """The posts as they stand: every post's rows of the newest load that holds it.

        Rows without a post_id can't be told apart, so none replaces another.
        """
        return _newest(self._facts(spark)).drop(BATCH_COL)

    def load(self, posts: DataFrame) -> None:
        """Bring all tables up to date with an export.  Loading it again changes nothing."""
        spark = posts.sparkSession
        done = self.reasons.last_batch(spark)
        number = 0 if done is None else done + 1
        folder = batch_folder(f"{self.path}/data_airline", number)
        posts.select("post_id", "airline", F.col("airline_sentiment").alias("sentiment"), "negativereason") \
            .write.mode("overwrite").parquet(folder)
        new = spark.read.schema(FACT_SCHEMA).parquet(folder)
        old = _newest(self._facts(spark).join(new.select("post_id"), "post_id", "left_semi"))
        change = new.withColumn("posts", F.lit(1)).unionByName(old.select(*new.columns, F.lit(-1).alias("posts")))
        labels = {name: F.col("posts") * is_label("sentiment", label).cast("int") for label, name in SENTIMENT_COLUMNS.items()}
        self._add(self.sentiments, "airline", change.select("airline", "posts", *[c.alias(n) for n, c in labels.items()]), number)
        self._add(self.reasons, "negativereason", change.select("negativereason", "posts"), number)

    def _add(self, totals: SnapshotTable, group: str, change: DataFrame, number: int) -> None:
        """Write the totals before this load plus the change; groups without posts go."""
        sums = [F.sum(c).alias(c) for c in change.columns if c != group]
        moved = change.groupBy(group).agg(*sums)
        before = totals.latest_before(change.sparkSession, number) if number else None
        if before is not None:
            moved = moved.unionByName(before).groupBy(group).agg(*sums)
        totals.write_batch(moved.filter(F.col("posts") > 0), number)

    def total_sentiments(self, spark: SparkSession) -> DataFrame:
        """Per airline the posts of each label."""
        return self._totals(spark, self.sentiments).select("airline", *SENTIMENT_COLUMNS.values())

    def total_negativereasons(self, spark: SparkSession) -> DataFrame:
        """Per complaint reason its posts, whatever their label."""
        return self._totals(spark, self.reasons).select("negativereason", F.col("posts").alias("total"))

    def _totals(self, spark: SparkSession, totals: SnapshotTable) -> DataFrame:
        done = self.reasons.last_batch(spark)
        if done is None:
            raise FileNotFoundError(self.path)
        return totals.latest_before(spark, done + 1)


def _newest(facts: DataFrame) -> DataFrame:
    """Facts without those that a later load replaces; loads after the first tend to be small, and are looked up."""
    later = facts.filter(F.col(BATCH_COL) > 0).groupBy("post_id").agg(F.max(BATCH_COL).alias("_last"))
    return facts.join(later, "post_id", "left").filter(F.col("_last").isNull() | (F.col(BATCH_COL) == F.col("_last"))).drop("_last")
