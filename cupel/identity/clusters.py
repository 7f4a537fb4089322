"""Cluster accounts across all systems by shared current or historical email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import email_address
from cupel.identity.xref import ACCOUNT_KEY, DIRECTORY
from cupel.operators.components import connected_components
from cupel.operators.joins import join_dimension
from cupel.sources.scratch import materialize


def identity_clusters(users: DataFrame, account_versions: DataFrame) -> DataFrame:
    """Return each account with its cluster's minimum account key, size and directory account count.

    Graph nodes are email addresses: each account links its addresses to the smallest of them.
    Most accounts have a single address and add no edge, regardless of how many others share it.
    """
    directory_emails = users.select(
        F.lit(DIRECTORY).alias("source_system"),
        F.trim("user_id").alias("source_user_id"),
        F.explode(F.array("mail", "user_principal_name")).alias("email"),
    ).withColumn("email", email_address("email"))
    all_emails = directory_emails.unionByName(
        account_versions.select(*ACCOUNT_KEY, "email")
    )
    account_emails = materialize(all_emails.distinct())

    accounts = account_emails.groupBy(*ACCOUNT_KEY).agg(F.min("email").alias("node"))
    roots = connected_components(
        join_dimension(account_emails, accounts, ACCOUNT_KEY), "email", "node"
    )
    members = join_dimension(accounts, roots, ["node"]).select(
        *ACCOUNT_KEY, F.coalesce("root", "node").alias("root")
    )

    in_directory = F.col("source_system") == DIRECTORY
    clusters = members.groupBy("root").agg(
        F.min(F.struct(*ACCOUNT_KEY)).alias("least"),
        F.count("*").alias("size"),
        F.count_if(in_directory).alias("in_directory"),
    )
    # An account with no email has a null root, so it misses the join and forms a singleton cluster.
    return join_dimension(members, clusters, ["root"]).select(
        *ACCOUNT_KEY,
        F.coalesce("least.source_system", "source_system").alias("cluster_system"),
        F.coalesce("least.source_user_id", "source_user_id").alias("cluster_user_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
        F.coalesce("in_directory", in_directory.cast("bigint")).alias(
            "directory_accounts"
        ),
    )
