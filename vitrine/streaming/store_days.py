"""Daily sales per store, kept current while records stream in.

The stream remembers every sale it has counted, without a time limit, because a record may be sent again or arrive
months after its sale.  Counted sales are kept as Parquet in the checkpoint folder, not in the executors' memory, and
each micro-batch is compared with all of them, so few large batches cost less than many small ones.  A batch writes its
sales, and the new totals of the store days that it changed, in folders of its own, which a repeated batch overwrites,
so a stop at any point neither loses nor doubles a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.dates import parse_sale_date
from vitrine.functions.money import money_sum
from vitrine.functions.text import text_or_nan
from vitrine.operators.cleaning import nan_as_null
from vitrine.operators.enrich import add_line_total
from vitrine.schema import RAW_SALES_SCHEMA

BATCH = "lote"

# What tells sales apart: the id, and whether it is missing, as joins don't match NULL.
SALE_KEY = ["venda_id", "sem_id"]


def dated_sales(raw: DataFrame) -> DataFrame:
    """Trimmed store, sale day and gross of each ``venda_id``, once; records without a valid date are left out."""
    return (raw.transform(nan_as_null).transform(add_line_total)
            .select(F.coalesce("venda_id", F.lit(0)).alias("venda_id"), F.col("venda_id").isNull().alias("sem_id"),
                    text_or_nan("loja").alias("loja"), F.to_date(parse_sale_date("data_venda")).alias("dia"), "total_venda")
            .where(F.col("dia").isNotNull())
            .dropDuplicates(SALE_KEY))


def day_totals(sales: DataFrame) -> DataFrame:
    """Number and gross of the sales of each store and day."""
    return sales.groupBy("loja", "dia").agg(F.count(F.lit(1)).alias("vendas"), money_sum("total_venda").alias("faturamento"))


def store_days(raw: DataFrame) -> DataFrame:
    """Sales and gross per trimmed store and sale day, each ``venda_id`` once; records without a valid date are left out."""
    return day_totals(dated_sales(raw))


def start_store_days_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start counting the raw files landing in ``source_dir``; started again with its checkpoint, it goes on there.

    With ``available_now`` the query processes what has landed and stops.
    """
    reader = spark.readStream.schema(RAW_SALES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    counted = f"{checkpoint_dir}/vendas"

    def publish(records: DataFrame, batch: int) -> None:
        sales = dated_sales(records)
        if batch > 0:
            earlier = spark.read.parquet(counted).where(F.col(BATCH) < batch).select(*SALE_KEY)
            sales = sales.join(earlier.hint("merge"), SALE_KEY, "left_anti")
        sales.write.mode("overwrite").parquet(f"{counted}/{BATCH}={batch}")
        totals = day_totals(spark.read.parquet(f"{counted}/{BATCH}={batch}")).withColumn("mudou", F.lit(True))
        if batch > 0:
            totals = totals.unionByName(read_store_days(spark, sink_dir, batch).withColumn("mudou", F.lit(False)))
        (totals.groupBy("loja", "dia")
         .agg(F.sum("vendas").alias("vendas"), money_sum("faturamento").alias("faturamento"), F.max("mudou").alias("mudou"))
         .where("mudou").drop("mudou").write.mode("overwrite").parquet(f"{sink_dir}/{BATCH}={batch}"))

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_store_days(spark: SparkSession, sink_dir: str, before: int | None = None) -> DataFrame:
    """The current totals: what the latest batch, or the latest ``before`` a given one, published for each store day."""
    published = spark.read.parquet(sink_dir)
    if before is not None:
        published = published.where(F.col(BATCH) < before)
    return (published.groupBy("loja", "dia").agg(F.max_by(F.struct("vendas", "faturamento"), BATCH).alias("latest"))
            .select("loja", "dia", "latest.*"))
