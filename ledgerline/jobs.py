"""Jobs over one database folder: each reads the stored tables and returns its result.

Every function here takes ``(spark, root)``, where ``root`` is a folder of
``<table>.parquet`` datasets, and returns a lazy DataFrame. The work itself
lives in :mod:`ledgerline.plans`, as functions of DataFrames; these jobs
only bind them to stored tables and to the parameters a deployment uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .plans import changes, checks, dashboard, feeds, history, ledgers, members, models, pipelines, referrals, reports, sheets, sync
from .plans.members import MemberFilter
from .schemas import MEMBER_TABLES
from .sources import export, feed_store
from .tables import Tables, read_table, scratch_dir

# Reporting clock of the stored data set: "now" for the inactivity and follow-up reports.
AS_OF = dt.datetime(2024, 12, 31, 0, 0, 0)
# The member-list queries a back office runs most.
SEARCH_FILTER = MemberFilter(search="ri", status=0, min_deposit=100)
COUNT_FILTER = MemberFilter(search="a_", reg_source="Android", city="")
PAGE_FILTER = MemberFilter(status=0)
PAGE, PAGE_SIZE = 3, 50
# The deposit backfill window: one feed, one package, one week of export days.
BACKFILL = ("deposits", 10, dt.date(2024, 11, 1), dt.date(2024, 11, 7))


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Dashboard


def summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return dashboard.summary(t.users, t.deposits, t.withdrawals, t.wallet_details)


def registrations_over_time(spark, root) -> DataFrame:
    return dashboard.registrations_over_time(_t(spark, root).users)


def top_cities(spark, root) -> DataFrame:
    return dashboard.top_cities(_t(spark, root).users)


def agent_funnel(spark, root) -> DataFrame:
    return dashboard.agent_funnel(_t(spark, root).user_agents)


def balance_distribution(spark, root) -> DataFrame:
    return dashboard.balance_distribution(_t(spark, root).user_financials)


def member_levels(spark, root) -> DataFrame:
    return dashboard.member_levels(_t(spark, root).user_agents)


def platform_split(spark, root) -> DataFrame:
    return dashboard.platform_split(_t(spark, root).users)


def channel_split(spark, root) -> DataFrame:
    return dashboard.channel_split(_t(spark, root).users)


def deposit_distribution(spark, root) -> DataFrame:
    return dashboard.deposit_distribution(_t(spark, root).user_financials)


def im_status(spark, root) -> DataFrame:
    return dashboard.im_status(_t(spark, root).user_im)


def daily_active_users(spark, root) -> DataFrame:
    return dashboard.daily_active_users(_t(spark, root).user_devices)


def share_of_total(spark, root) -> DataFrame:
    t = _t(spark, root)
    return dashboard.share_of_total(t.users, t.user_im)


# Reports


def top_depositors(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.top_depositors(t.users, t.user_financials, 20)


def top_withdrawals(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.top_withdrawals(t.users, t.user_financials, 20)


def inactive_users(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.inactive_users(t.users, t.user_devices, t.user_financials, AS_OF, days=7)


def agent_performance(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.agent_performance(t.users, t.user_agents, t.user_financials)


def channel_performance(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.channel_performance(t.users, t.user_financials)


def zero_deposit_users(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.zero_deposit_users(t.users, t.user_financials, t.user_devices)


def high_balance_users(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.high_balance_users(t.users, t.user_financials, 20)


def city_financials(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.city_financials(t.users, t.user_financials)


def new_users_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.new_users_summary(t.users, t.user_financials)


def followup_due(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.followup_due(t.users, t.user_followup, t.user_financials, t.user_devices, AS_OF)


def city_top_depositors(spark, root) -> DataFrame:
    t = _t(spark, root)
    return reports.city_top_depositors(t.users, t.user_financials)


# Members


def _four(t):
    return t.users, t.user_financials, t.user_agents, t.user_devices


def _six(t):
    return t.users, t.user_financials, t.user_agents, t.user_devices, t.user_im, t.user_followup


def search_users(spark, root) -> DataFrame:
    return members.search_users(*_four(_t(spark, root)), SEARCH_FILTER)


def count_users(spark, root) -> DataFrame:
    return members.count_users(*_four(_t(spark, root)), COUNT_FILTER)


def page_users(spark, root) -> DataFrame:
    return members.page_users(*_four(_t(spark, root)), PAGE_FILTER, page=PAGE, page_size=PAGE_SIZE)


def user_profile(spark, root) -> DataFrame:
    t = _t(spark, root)
    return members.user_profile(*_six(t), ids=t.member_changes)


def user_referrals(spark, root) -> DataFrame:
    t = _t(spark, root)
    return members.user_referrals(t.users, t.user_financials, t.user_agents)


def member_wide(spark, root) -> DataFrame:
    return members.member_wide(*_six(_t(spark, root)))


def label_users(spark, root) -> DataFrame:
    t = _t(spark, root)
    return members.label_users(t.users, t.user_financials, t.user_devices)


def stub_users(spark, root) -> DataFrame:
    return members.stub_users(*_six(_t(spark, root)))


def duplicate_phone_accounts(spark, root) -> DataFrame:
    return members.duplicate_phone_accounts(_t(spark, root).users)


def shared_device_accounts(spark, root) -> DataFrame:
    return members.shared_device_accounts(_t(spark, root).user_devices)


def linked_accounts(spark, root) -> DataFrame:
    t = _t(spark, root)
    return members.linked_accounts(t.users, t.user_devices)


# Ledgers


def reconcile_deposit_totals(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.reconcile_deposit_totals(t.user_financials, t.deposits)


def reconcile_wallet_balance(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.reconcile_wallet_balance(t.user_financials, t.wallet_details)


def daily_ledger_totals(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.daily_ledger_totals(t.deposits, t.withdrawals)


def deposit_channel_daily(spark, root) -> DataFrame:
    return ledgers.deposit_channel_daily(_t(spark, root).deposits)


def first_deposit_conversion(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.first_deposit_conversion(t.users, t.deposits)


def cohort_monthly_deposits(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.cohort_monthly_deposits(t.users, t.deposits)


def rolling_7day_deposits(spark, root) -> DataFrame:
    return ledgers.rolling_7day_deposits(_t(spark, root).deposits)


def withdrawal_turnaround(spark, root) -> DataFrame:
    return ledgers.withdrawal_turnaround(_t(spark, root).withdrawals)


def user_ledger_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.user_ledger_summary(t.deposits, t.withdrawals)


def withdrawal_funding(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.withdrawal_funding(t.deposits, t.withdrawals)


def orphan_ledger_users(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.orphan_ledger_users(t.users, t.deposits, t.withdrawals, t.wallet_details)


def dangling_inviters(spark, root) -> DataFrame:
    t = _t(spark, root)
    return ledgers.dangling_inviters(t.users, t.user_agents)


def approx_distinct_payers_daily(spark, root) -> DataFrame:
    return ledgers.approx_distinct_payers_daily(_t(spark, root).deposits)


def approx_deposit_quantiles(spark, root) -> DataFrame:
    return ledgers.approx_deposit_quantiles(_t(spark, root).deposits)


# Feeds


def normalize_deposits(spark, root) -> DataFrame:
    return feeds.normalize_deposits(_t(spark, root).feed_records)


def normalize_withdrawals(spark, root) -> DataFrame:
    return feeds.normalize_withdrawals(_t(spark, root).feed_records)


def normalize_wallet(spark, root) -> DataFrame:
    return feeds.normalize_wallet(_t(spark, root).feed_records)


def extract_feed_users(spark, root) -> DataFrame:
    return feeds.extract_feed_users(_t(spark, root).feed_records)


def feed_rejects(spark, root) -> DataFrame:
    return feeds.feed_rejects(_t(spark, root).feed_records)


def _after(spark, root, run, table, **options) -> DataFrame:
    """Run a pipeline into a fresh folder and read one of the tables that it wrote."""
    folder = scratch_dir(spark, "tables")
    run(spark, root, folder, **options)
    return read_table(spark, folder, table)


def sync_feeds(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_sync, "deposits")


def upsert_users(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_sync, "users", tables=["users"])


def upsert_withdrawals(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_sync, "withdrawals", tables=["withdrawals"])


def upsert_wallet(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_sync, "wallet_details", tables=["wallet_details"])


def sync_feeds_overwrite(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_overwrite_sync, "deposits")


def store_feed_records(spark, root) -> DataFrame:
    store = scratch_dir(spark, "feed-store")
    feed_store.add_records(_t(spark, root).feed_records, store)
    return feed_store.read_records(spark, store)


def backfill_feed_window(spark, root) -> DataFrame:
    """The deposits after a backfill of :data:`BACKFILL` from a store of the folder's records."""
    return sync.backfill_feed_window(store_feed_records(spark, root), _t(spark, root).deposits, *BACKFILL)


def sync_audit(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_sync, "sync_runs", tables=["sync_runs"]).drop("failed", "run_failed")


def latest_sync_status(spark, root) -> DataFrame:
    return sync.latest_sync_status(sync.sync_audit(_t(spark, root).feed_records))


def payment_status_transitions(spark, root) -> DataFrame:
    return sync.payment_status_transitions(_t(spark, root).feed_records)


def payment_history(spark, root) -> DataFrame:
    return history.payment_history(_t(spark, root).feed_records)


def wallet_liability_daily(spark, root) -> DataFrame:
    t = _t(spark, root)
    return history.wallet_liability_daily(t.feed_records, t.wallet_details)


def late_feed_rows(spark, root) -> DataFrame:
    return sync.late_feed_rows(_t(spark, root).feed_records)


def feed_run_gaps(spark, root) -> DataFrame:
    return sync.feed_run_gaps(_t(spark, root).feed_records)


def feed_duplicate_report(spark, root) -> DataFrame:
    return sync.feed_duplicate_report(_t(spark, root).feed_records)


def approx_heavy_payers(spark, root) -> DataFrame:
    return sync.approx_heavy_payers(_t(spark, root).feed_records)


# Member sheets

# The command line's row range for a partial import: data rows [start, end) of each workbook.
SLICE_START, SLICE_END = 100, 600


def _stored_members(t: Tables) -> dict:
    return {name: t[name] for name in MEMBER_TABLES}


def split_member_sheet(spark, root) -> DataFrame:
    return sheets.split_member_sheet(_t(spark, root).member_rows)


def member_sheet_rejects(spark, root) -> DataFrame:
    return sheets.member_sheet_rejects(_t(spark, root).member_rows)


def slice_member_rows(spark, root) -> DataFrame:
    return sheets.slice_member_rows(_t(spark, root).member_rows, SLICE_START, SLICE_END)


def import_members(spark, root) -> DataFrame:
    return _after(spark, root, pipelines.run_import, "users")


# Member changes


def _after_changes(spark, root, table, *ops) -> DataFrame:
    export_dest = scratch_dir(spark, "export")
    return _after(spark, root, pipelines.run_member_changes, table, export_dest=export_dest, ops=ops)


def create_members(spark, root) -> DataFrame:
    return _after_changes(spark, root, "created_members", "create")


def update_members(spark, root) -> DataFrame:
    return _after_changes(spark, root, "users", "update")


def delete_members(spark, root) -> DataFrame:
    return _after_changes(spark, root, "users", "delete")


def apply_member_changes(spark, root) -> DataFrame:
    return _after_changes(spark, root, "users", "create", "update", "delete")


def publish_member_changes(spark, root) -> DataFrame:
    """The member export as it stands after all change requests were applied and saved."""
    dest = scratch_dir(spark, "export")
    pipelines.run_member_changes(spark, root, scratch_dir(spark, "tables"), export_dest=dest)
    return export.read_export(spark, dest)


def schema_violations(spark, root) -> DataFrame:
    return checks.schema_violations(_stored_members(_t(spark, root)))


def member_change_rejects(spark, root) -> DataFrame:
    t = _t(spark, root)
    return changes.member_change_rejects(t.member_changes, _stored_members(t))


# Referral graph


def referral_downline_size(spark, root) -> DataFrame:
    return referrals.referral_downline_size(_t(spark, root).user_agents)


def referral_depth(spark, root) -> DataFrame:
    return referrals.referral_depth(_t(spark, root).user_agents)


def referral_cycles(spark, root) -> DataFrame:
    return referrals.referral_cycles(_t(spark, root).user_agents)


def referral_clusters(spark, root) -> DataFrame:
    return referrals.referral_clusters(_t(spark, root).user_agents)


def agent_downline_deposits(spark, root) -> DataFrame:
    t = _t(spark, root)
    return referrals.agent_downline_deposits(t.users, t.user_agents, t.user_financials)


# Models and risk


def churn_propensity(spark, root) -> DataFrame:
    t = _t(spark, root)
    return models.churn_propensity(t.users, t.deposits, t.withdrawals)


def deposit_forecast(spark, root) -> DataFrame:
    return models.deposit_forecast(_t(spark, root).deposits)


def suspicious_account_score(spark, root) -> DataFrame:
    t = _t(spark, root)
    return models.suspicious_account_score(t.users, t.user_devices, t.user_agents, t.deposits, t.withdrawals)


def channel_status_mix(spark, root) -> DataFrame:
    return ledgers.channel_status_mix(_t(spark, root).deposits)
