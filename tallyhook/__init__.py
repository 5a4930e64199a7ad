"""tallyhook: Spark jobs for e-mail delivery events of a multi-tenant CRM.

Webhook requests land as raw rows; the jobs here validate and store them as
typed events, keep running per-mailing summaries, report delivery, bounce,
open and click rates per mailing, tenant and overall, restrict reports to what
a directory user may see, and maintain a normalized archive with migration,
rebuild and repair jobs.  Every job is a DataFrame plan; see the README.
"""

__version__ = "0.1.0"
