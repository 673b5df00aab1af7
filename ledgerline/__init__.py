"""ledgerline: member accounts and payment feeds as Spark jobs.

Loads member workbooks and deposit, withdrawal and wallet feeds, cleans them,
merges them into keyed tables in batch or with Structured Streaming, and
answers the dashboard, report, search and audit queries over those tables.
Every function builds a lazy DataFrame plan; nothing runs until an action.
"""

__version__ = "0.1.0"
