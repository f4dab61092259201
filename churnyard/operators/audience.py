"""What churn predictions say about groups of customers: for a dashboard, a campaign and the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKELY = 0.5
SEGMENT = ["country", "canal", "platform"]


def churn_by_segment(predictions: DataFrame) -> DataFrame:
    """Customers, mean score, likely churners and their order amounts by country, channel and platform.

    NULL is a group of its own. A user counts once in a group, with the highest of its scores there.
    """
    users = predictions.groupBy(*SEGMENT, "user_id").agg(F.max("churn_prediction").alias("score"), F.max("total_amount").alias("amount"))
    likely = F.col("score") >= LIKELY
    return users.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("score").alias("avg_prediction"), F.count_if(likely).alias("predicted_churners"),
        F.coalesce(F.sum(F.when(likely, F.col("amount"))), F.lit(0)).alias("amount_at_risk"),
    )


def campaign_addresses(predictions: DataFrame, users: DataFrame) -> DataFrame:
    """The e-mail addresses of likely churners, each once: email, its users' highest score, and their number.

    Predictions hold hashed addresses only, so the addresses are those of the raw ``users`` rows, without
    spaces around them and with A to Z as small letters.
    """
    likely = predictions.where(F.col("churn_prediction") >= LIKELY).groupBy("user_id").agg(F.max("churn_prediction").alias("churn_prediction"))
    email = F.translate(F.trim("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    addresses = users.select(F.col("id").alias("user_id"), email.alias("email")).where("email <> '' and user_id is not null").distinct()
    return likely.join(addresses, "user_id").groupBy("email").agg(
        F.max("churn_prediction").alias("churn_prediction"), F.count(F.lit(1)).alias("customers")
    )


def churn_by_section(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Visitors of each part of the shop, their mean score and the likely churners among them.

    A section is the first part of a page's path. Each visitor counts once in a section, with its highest score.
    """
    section = F.regexp_extract("url", r"^[^/]*/[^/]*/[^/]*/([^/?#]+)", 1)
    visits = events.select("user_id", section.alias("section")).where("section <> '' and user_id is not null").distinct()
    scores = predictions.groupBy("user_id").agg(F.max("churn_prediction").alias("score"))
    return visits.join(scores, "user_id").groupBy("section").agg(
        F.count(F.lit(1)).alias("visitors"), F.avg("score").alias("avg_prediction"), F.count_if(F.col("score") >= LIKELY).alias("predicted_churners")
    )
