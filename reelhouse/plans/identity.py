"""Accounts linked through shared phone numbers in their activity logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import staged_logs
from reelhouse.session import checkpoint_dir


def phone_holdings(inputs: Inputs) -> DataFrame:
    """Distinct (user_id, phone) pairs: a review row of the user shares its id with a log carrying the phone."""
    reviews = inputs.reviews.where(F.col("cid").isNotNull() & F.col("id_review").isNotNull()).select(
        "id_review", F.col("cid").alias("user_id")).distinct()
    phones = staged_logs(inputs.logs).where(F.col("log_id").isNotNull() & F.col("phone_number").isNotNull()).select(
        F.col("log_id").alias("id_review"), F.col("phone_number").alias("phone")).distinct()
    return reviews.join(phones, "id_review").select("user_id", "phone").distinct()


def phone_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: the smallest user id of its phone-sharing cluster, and the cluster size.

    Each phone is contracted to a star on its smallest holder, so a phone
    shared by k accounts adds k - 1 edges rather than k * (k - 1) / 2.
    """
    inputs = Inputs(spark, source_dir)
    checkpoint_dir(spark)
    holdings = phone_holdings(inputs).checkpoint(eager=True)
    # Grouped tables are stored before they are joined, so that the joins can split a hot phone or cluster.
    hub = holdings.groupBy("phone").agg(F.min("user_id").alias("hub")).checkpoint(eager=True)
    edges = holdings.join(hub, "phone").where(F.col("user_id") != F.col("hub")).select(
        F.col("user_id").alias("u"), F.col("hub").alias("v"))
    components = connected_components(edges)
    users = inputs.reviews.where(F.col("cid").isNotNull()).select(F.col("cid").alias("user_id")).distinct()
    labelled = users.join(components.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).cast("long").alias("component_size")).checkpoint(eager=True)
    return labelled.join(sizes, "component_id").select("user_id", "component_id", "component_size")
