"""Access jobs over the directory export and the permissions table.

Defaults: the requested instance is 'harborview'; report dates as in
:mod:`tallyhook.plans.reporting`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhook.operators import access
from tallyhook.plans.reporting import EVENTS_SQL, RATES_SQL, REPORT_END, REPORT_START, SUMS_SQL, mailings_cte
from tallyhook.session import apply_job_settings
from tallyhook.sources.tables import read_table

REQUESTED_INSTANCE = "harborview"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, base_dir, name)


def resolve_user_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.resolve_user_groups(_t(spark, base_dir, "dir_users"), _t(spark, base_dir, "dir_groups"))


def visible_instances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.visible_instances(resolve_user_groups_job(spark, base_dir), _t(spark, base_dir, "permissions"))


def scope_instances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.scope_instances(visible_instances_job(spark, base_dir), REQUESTED_INSTANCE)


def user_mailing_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    scope = scope_instances_job(spark, base_dir)
    return access.user_mailing_report(_t(spark, base_dir, "summary"), scope, REPORT_START, REPORT_END)


RESOLVE_USER_GROUPS_SQL = """
SELECT DISTINCT "user", group_name FROM (
  SELECT "user", split_part(regexp_replace(dn, '^[cC][nN]=', ''), ',', 1) AS group_name
  FROM (SELECT "user", unnest(member_of) AS dn FROM dir_users WHERE len(member_of) > 0)
  UNION ALL
  SELECT u."user", g.displayname[1] AS group_name
  FROM (SELECT "user", unnest(gidnumber) AS gid FROM dir_users
        WHERE member_of IS NULL OR len(member_of) = 0) u
  JOIN dir_groups g ON g.gidnumber = u.gid AND list_contains(g.object_class, 'groupOfNames')
) WHERE group_name IS NOT NULL"""

VISIBLE_INSTANCES_SQL = f"""
WITH ug AS ({RESOLVE_USER_GROUPS_SQL}),
items AS (SELECT trim(instance) AS instance, trim(unnest(string_split(groups, ','))) AS group_name
          FROM permissions)
SELECT DISTINCT ug."user", items.instance FROM ug JOIN items ON ug.group_name = items.group_name"""

SCOPE_INSTANCES_SQL = f"""
WITH v AS ({VISIBLE_INSTANCES_SQL}),
hit AS (SELECT DISTINCT "user" FROM v WHERE instance = '{REQUESTED_INSTANCE}')
SELECT v."user", v.instance FROM v
WHERE v."user" NOT IN (SELECT "user" FROM hit) OR v.instance = '{REQUESTED_INSTANCE}'"""

USER_MAILING_REPORT_SQL = f"""
WITH scope AS ({SCOPE_INSTANCES_SQL}),
{mailings_cte("true")},
um AS (SELECT s."user", pm.* FROM pm
       JOIN (SELECT DISTINCT "user", lower(rtrim(instance, ' ')) AS k FROM scope) s
         ON lower(rtrim(pm.instance, ' ')) = s.k),
lv AS (SELECT "user", 0 AS level, instance, mailing_id, category, submitted_at, 1::BIGINT AS mailing_count,
              {EVENTS_SQL} FROM um
       UNION ALL
       SELECT "user", 1, instance, NULL, NULL, NULL, count(*)::BIGINT, {SUMS_SQL} FROM um GROUP BY "user", instance
       UNION ALL
       SELECT "user", 3, NULL, NULL, NULL, NULL, count(*)::BIGINT, {SUMS_SQL} FROM um GROUP BY "user")
SELECT "user", level::INT AS level, instance, mailing_id::BIGINT AS mailing_id, category, submitted_at,
       mailing_count, {EVENTS_SQL}, {RATES_SQL}
FROM lv"""
