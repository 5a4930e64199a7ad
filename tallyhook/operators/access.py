"""Who may see which tenant: directory groups → visible instances → report scope.

Group membership comes from a directory export (``member_of`` DNs, or numeric
group ids resolved through the group entries).  A permissions row lists, per
instance, the comma-separated names of groups allowed to see it.  An empty
scope never widens to all instances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhook.functions.names import name_key
from tallyhook.operators.report import pivot_mailings, report_levels

GROUP_CLASS = "groupOfNames"


def resolve_user_groups(users: DataFrame, groups: DataFrame) -> DataFrame:
    """(user, group_name) pairs from DNs, or from group ids when a user has no DNs."""
    has_dns = F.coalesce(F.size("member_of") > 0, F.lit(False))
    from_dns = (users.filter(has_dns)
                .select("user", F.explode("member_of").alias("dn"))
                .select("user", F.substring_index(F.regexp_replace("dn", "^(?i)cn=", ""), ",", 1)
                        .alias("group_name")))
    ids = (users.filter(~has_dns)
           .select("user", F.explode("gidnumber").alias("gid")))
    named = (groups.filter(F.array_contains("object_class", GROUP_CLASS))
             .select(F.col("gidnumber").alias("gid"), F.try_element_at("displayname", F.lit(1)).alias("group_name"))
             .filter(F.col("group_name").isNotNull()))
    from_ids = ids.join(named, "gid", "inner").select("user", "group_name")
    return from_dns.unionByName(from_ids).filter(F.col("group_name").isNotNull()).distinct()


def _trimmed(name: str):
    """Text without white space around it."""
    return F.regexp_replace(name, r"^\s+|\s+\z", "")


def permission_items(permissions: DataFrame) -> DataFrame:
    """(instance, group_name): one row per trimmed item of each permissions list."""
    return permissions.select(_trimmed("instance").alias("instance"),
                              F.explode(F.split("groups", ",")).alias("item")).select(
        "instance", _trimmed("item").alias("group_name"))


def visible_instances(user_groups: DataFrame, permissions: DataFrame) -> DataFrame:
    """(user, instance) for every instance one of the user's groups may see (exact names)."""
    items = permission_items(permissions)
    return user_groups.join(items, "group_name", "inner").select("user", "instance").distinct()


def scope_instances(visible: DataFrame, requested: str | None) -> DataFrame:
    """Narrow each user's visible instances to ``requested`` when the user may see it.

    A blank or forbidden request keeps all of the user's visible instances.
    """
    if requested is None or requested == "":
        return visible
    hits = visible.filter(F.col("instance") == F.lit(requested)).select("user").distinct().withColumn(
        "_hit", F.lit(True))
    j = visible.join(hits, "user", "left")
    keep = F.when(F.col("_hit"), F.col("instance") == F.lit(requested)).otherwise(F.lit(True))
    return j.filter(keep).select("user", "instance")


def user_mailing_report(summary: DataFrame, scope: DataFrame, start, end) -> DataFrame:
    """Each user's mailing report over their scope (user, instance), prefixed by user.

    Mailing rows are computed once for all instances.  Many users see the same
    instances, so each distinct set of instances gets one report, which is then
    joined to its users.  Names match ignoring case and trailing spaces.
    """
    sets = (scope.groupBy("user").agg(F.array_sort(F.collect_set(name_key("instance"))).alias("_keys"))
            .withColumn("_set", F.sha2(F.to_json("_keys"), 256)))
    members = sets.groupBy("_set").agg(F.first("_keys").alias("_keys")).select("_set", F.explode("_keys").alias("_k"))
    mailings = pivot_mailings(summary, start, end, None)
    per_set = mailings.join(members, name_key(mailings["instance"]) == members["_k"], "inner").drop("_k")
    report = report_levels(per_set, group_cols=["_set"])
    return sets.select("user", "_set").join(report, "_set").drop("_set")
