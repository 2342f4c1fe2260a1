"""Loss reports for management and regulators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, year

from lossbook.functions.dates import quarter_index
from lossbook.functions.money import exact_sum, to_cents
from lossbook.operators.dedupe import top_per_group
from lossbook.schemas import IMPACT


def quarterly_losses(fact: DataFrame) -> DataFrame:
    """Aggregate losses by quarter, unit and category, with a trailing four-quarter total."""
    keys = ["business_unit", "risk_category"]
    quarter_no = quarter_index(col("date_occurred")).alias("quarter_no")
    trailing_year = Window.partitionBy(*keys).orderBy("quarter_no").rangeBetween(-3, 0)
    trailing_cents = F.sum(to_cents(col("total_impact_eur"))).over(trailing_year)
    return (
        fact.groupBy("quarter", quarter_no, *keys)
        .agg(
            count("*").alias("incident_count"),
            exact_sum(col(IMPACT)).alias("total_impact_eur"),
            F.max(IMPACT).alias("largest_impact_eur"),
        )
        .withColumn("trailing_year_impact_eur", trailing_cents / 100)
        .drop("quarter_no")
    )


def largest_losses_per_unit(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest booked losses per business unit and year."""
    keys = ["business_unit", "loss_year"]
    losses = incidents.withColumn("loss_year", year("date_occurred")).dropna(
        subset=["loss_year", IMPACT]
    )
    ranked = top_per_group(
        losses, keys, [desc(IMPACT), "incident_id"], top_n, "loss_rank"
    )
    return ranked.select(*keys, "loss_rank", "incident_id", "risk_category", IMPACT)
