"""Bulk sign-up: validate a batch of sign-up forms and create the users.

The taken-name test needs the existing names only for the batch's own
names: the batch's lower-cased names are semi-joined into the users table
first, so the users table is scanned but not shuffled when the batch is
small.  New ids follow the highest id in use, in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.text import strip_unicode
from parley.functions.validation import clean_field, nfkc, password_errors, username_shape_errors
from parley.operators.ranking import global_positions
from parley.session import shared_dir


def _batch(signups: DataFrame) -> DataFrame:
    return signups.dropDuplicates(["request_id"])


def validate_usernames(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Per sign-up: the cleaned username and its errors, ``username_taken`` included."""
    batch = _batch(signups).withColumn("username", nfkc(clean_field(F.col("username"))))
    batch = batch.withColumn("_shape", username_shape_errors(F.col("username"))).withColumn(
        "_folded", F.lower(F.col("username")))
    wanted = batch.select("_folded").distinct()
    taken = (users.select(F.lower(F.col("username")).alias("_folded"))
             .join(wanted, "_folded", "left_semi").distinct().withColumn("_taken", F.lit(True)))
    checked = batch.join(taken, "_folded", "left")
    is_taken = (F.size("_shape") == 0) & F.coalesce(F.col("_taken"), F.lit(False))
    errors = F.when(is_taken, F.array(F.lit("username_taken"))).otherwise(F.col("_shape"))
    return checked.withColumn("errors", errors).drop("_shape", "_taken", "_folded")


def validate_passwords(signups: DataFrame, users: DataFrame, common_passwords: DataFrame) -> DataFrame:
    """Per sign-up: the password policy errors."""
    named = validate_usernames(signups, users)
    common = common_passwords.select(F.col("password").alias("_common")).distinct()
    keyed = named.withColumn("_key", F.lower(strip_unicode(F.col("password1"))))
    joined = keyed.join(common, keyed["_key"] == common["_common"], "left")
    errors = password_errors(F.col("password1"), F.col("password2"), F.col("username"),
                             F.size("errors") == 0, F.col("_common").isNotNull())
    return joined.select("request_id", "username", F.col("errors").alias("username_errors"),
                         errors.alias("errors"))


def register_users(signups: DataFrame, users: DataFrame, common_passwords: DataFrame) -> DataFrame:
    """Per sign-up: created with a fresh id, or rejected with every error."""
    shared_dir(users.sparkSession)
    checked = validate_passwords(signups, users, common_passwords)
    errors = F.array_sort(F.array_distinct(F.concat("username_errors", "errors")))
    checked = checked.withColumn("errors", errors).withColumn("_folded", F.lower(F.col("username"))).checkpoint()
    valid = checked.filter(F.size("errors") == 0)
    first = Window.partitionBy("_folded").orderBy("request_id")
    contest = valid.withColumn("_rank", F.row_number().over(first)).select("request_id", "_rank")
    ranked = checked.join(contest, "request_id", "left")
    lost = F.coalesce(F.col("_rank") > 1, F.lit(False))
    ranked = ranked.withColumn("errors", F.when(lost, F.array(F.lit("username_taken"))).otherwise(F.col("errors")))
    winners = ranked.filter(F.size("errors") == 0).select("request_id")
    last_id = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    ids = global_positions(winners, ["request_id"], "user_id", start=last_id + 1)
    out = ranked.join(ids, "request_id", "left")
    created = F.col("user_id").isNotNull()
    return out.select(
        "request_id",
        F.when(created, F.lit("created")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(created, F.array().cast("array<string>")).otherwise(F.col("errors")).alias("errors"),
        "user_id", "username")


def new_users(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The users snapshot with the created users added."""
    created = outcomes.filter(F.col("outcome") == "created").select(F.col("user_id").alias("id"), "username")
    return users.select("id", "username").unionByName(created)
