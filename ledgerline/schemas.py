"""Declared schemas of the member, ledger and feed tables.

Every stored table has a fixed ``StructType``. Text columns carry their
maximum width, which the cleaning functions enforce by truncation and the
member-change validation enforces by rejection.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
TS = TimestampNTZType()

# (name, type, width or None, default for an absent field or None)
_USERS = [
    ("user_id", LongType(), None, None),
    ("username", StringType(), 100, None),
    ("gender", ShortType(), None, 0),
    ("phone", StringType(), 20, None),
    ("email", StringType(), 200, None),
    ("birth_date", TS, None, None),
    ("city", StringType(), 100, None),
    ("register_ip", StringType(), 50, None),
    ("user_status", ShortType(), None, 0),
    ("is_test", ShortType(), None, 0),
    ("app_version", StringType(), 50, None),
    ("reg_version", StringType(), 50, None),
    ("reg_source", StringType(), 50, None),
    ("reg_channel", StringType(), 100, None),
    ("package_id", IntegerType(), None, None),
    ("mark", StringType(), 500, None),
    ("tag", StringType(), 200, None),
    ("create_time", TS, None, None),
    ("update_time", TS, None, None),
]
_FINANCIALS = [
    ("user_id", LongType(), None, None),
    ("balance", MONEY, None, 0),
    ("user_balance", MONEY, None, 0),
    ("total_deposits", MONEY, None, 0),
    ("total_withdrawals", MONEY, None, 0),
    ("frozen_amount", MONEY, None, 0),
    ("withdraw_limit", MONEY, None, 0),
    ("recharge_count", IntegerType(), None, 0),
]
_AGENTS = [
    ("user_id", LongType(), None, None),
    ("agent_status", ShortType(), None, None),
    ("agent_user_id", LongType(), None, None),
    ("parent_user_id", LongType(), None, None),
    ("direct_parent", LongType(), None, None),
    ("agent_level1", LongType(), None, None),
    ("agent_level2", LongType(), None, None),
    ("agent_level3", LongType(), None, None),
    ("agent_level4", LongType(), None, None),
    ("agent_level", ShortType(), None, None),
    ("inviter_user_id", LongType(), None, None),
    ("member_level", ShortType(), None, 0),
]
_DEVICES = [
    ("user_id", LongType(), None, None),
    ("register_device", StringType(), 200, None),
    ("login_device", StringType(), 200, None),
    ("last_login_device", StringType(), 200, None),
    ("device_id", StringType(), 200, None),
    ("push_token", StringType(), 500, None),
    ("last_active_time", TS, None, None),
]
_IM = [
    ("user_id", LongType(), None, None),
    ("im_user_id", StringType(), 100, None),
    ("im_user_status", StringType(), 10, None),
    ("im_customer", StringType(), 100, None),
    ("group_name", StringType(), 100, None),
    ("adjust_adid", StringType(), 200, None),
]
_FOLLOWUP = [
    ("user_id", LongType(), None, None),
    ("flow_up_time", TS, None, None),
    ("next_flow_up_time", TS, None, None),
]
_LEDGER = [
    ("user_id", LongType(), None, None),
    ("username", StringType(), 100, None),
    ("phone", StringType(), 20, None),
    ("amount", MONEY, None, None),
    ("status", StringType(), 50, None),
    ("channel", StringType(), 100, None),
    ("create_time", TS, None, None),
    ("update_time", TS, None, None),
]
_WALLET = [
    ("user_id", LongType(), None, None),
    ("username", StringType(), 100, None),
    ("phone", StringType(), 20, None),
    ("balance", MONEY, None, None),
    ("total_deposits", MONEY, None, None),
    ("total_withdrawals", MONEY, None, None),
    ("update_time", TS, None, None),
]

# The six member tables, hub first, in the order of the wide member row.
MEMBER_TABLE_COLUMNS = {
    "users": _USERS,
    "user_financials": _FINANCIALS,
    "user_agents": _AGENTS,
    "user_devices": _DEVICES,
    "user_im": _IM,
    "user_followup": _FOLLOWUP,
}
MEMBER_TABLES = list(MEMBER_TABLE_COLUMNS)
SATELLITES = MEMBER_TABLES[1:]


def _struct(cols) -> StructType:
    return StructType([StructField(n, t, n != "user_id") for n, t, _, _ in cols])


SCHEMAS: dict[str, StructType] = {name: _struct(cols) for name, cols in MEMBER_TABLE_COLUMNS.items()}
SCHEMAS["deposits"] = _struct(_LEDGER)
SCHEMAS["withdrawals"] = _struct(_LEDGER)
SCHEMAS["wallet_details"] = _struct(_WALLET)
SCHEMAS["feed_records"] = StructType(
    [
        StructField("feed", StringType(), False),
        StructField("package_id", IntegerType(), False),
        StructField("query_date", DateType(), False),
        StructField("run_seq", LongType(), False),
        StructField("landed_at", TS, False),
        StructField("file", StringType(), False),
        StructField("row_no", LongType(), False),
        StructField("record", StringType(), False),
    ]
)
SCHEMAS["member_rows"] = StructType(
    [
        StructField("file", StringType(), False),
        StructField("row_no", LongType(), False),
        StructField("cells", ArrayType(StringType()), False),
    ]
)
SCHEMAS["member_changes"] = StructType(
    [
        StructField("change_id", LongType(), False),
        StructField("op", StringType(), False),
        StructField("user_id", LongType(), True),
        StructField("submitted_at", TS, False),
        StructField("fields", StringType(), True),
    ]
)
SCHEMAS["sync_runs"] = StructType(
    [
        StructField("run_seq", LongType(), False),
        StructField("feed", StringType(), False),
        StructField("synced_at", TS, True),
        StructField("rows_fetched", LongType(), True),
        StructField("rows_valid", LongType(), True),
        StructField("rows_rejected", LongType(), True),
        StructField("status", StringType(), True),
        StructField("error", StringType(), True),
        StructField("run_line", StringType(), True),
        StructField("failed", BooleanType(), True),
        StructField("run_failed", BooleanType(), True),
    ]
)

# Every member field with its type, width and default, user_id first (50 columns).
MEMBER_FIELDS: list[tuple] = []
for _cols in MEMBER_TABLE_COLUMNS.values():
    for _c in _cols:
        if _c[0] != "user_id" or not MEMBER_FIELDS:
            MEMBER_FIELDS.append(_c)
MEMBER_COLUMNS = [c[0] for c in MEMBER_FIELDS]
FIELD_TYPE = {c[0]: c[1] for c in MEMBER_FIELDS}
FIELD_WIDTH = {c[0]: c[2] for c in MEMBER_FIELDS if c[2]}
FIELD_DEFAULT = {c[0]: c[3] for c in MEMBER_FIELDS}


def table_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


# Member sheet layout: the field at each zero-based cell position (None = unused).
SHEET_LAYOUT = [
    "user_id", "agent_status", "agent_user_id", "parent_user_id", "direct_parent",
    "agent_level1", "agent_level2", "agent_level3", "agent_level4", "agent_level",
    "username", "gender", "phone", "email", "register_ip",
    "birth_date", "app_version", "register_device", "login_device", "reg_channel",
    "is_test", "inviter_user_id", "reg_source", "last_active_time", "last_login_device",
    "device_id", "user_status", "push_token", "member_level", "reg_version",
    None, "balance", "recharge_count", None, None,
    None, None, None, "user_balance", "total_deposits",
    "frozen_amount", "total_withdrawals", "withdraw_limit", "city", "mark",
    "flow_up_time", "next_flow_up_time", "tag", "im_user_id", "im_user_status",
    "group_name", "adjust_adid", "im_customer", "create_time", "update_time",
    "package_id",
]
SHEET_POSITION = {name: i for i, name in enumerate(SHEET_LAYOUT) if name}

# Feed names in the order a sync run applies them.
FEEDS = ["deposits", "withdrawals", "wallet"]
FEED_TABLE = {"deposits": "deposits", "withdrawals": "withdrawals", "wallet": "wallet_details"}

# Header aliases of the feed exports, in priority order, per feed and field.
WITHDRAWAL_STATUS_LEGEND = "0 Under review, 1 Payment processing, 2 Completed, 3 Rejected, 4 Failed"
ID_KEYS = ["UserId", "userId", "user_id"]
FEED_ALIASES = {
    "deposits": {
        "create_time": ["createTime", "create_time"],
        "username": ["username", "nickName"],
        "phone": ["userPhone", "phone"],
        "amount": ["RechargeAmount", "amount", "rechargeAmount"],
        "status": ["status", "state"],
        "channel": ["channelName", "channel", "Withdraw Payment Channels"],
        "update_time": ["updateTime", "update_time"],
    },
    "withdrawals": {
        "create_time": ["createTime", "create_time"],
        "username": ["username", "bankName"],
        "phone": ["userPhone", "phone"],
        "amount": ["WithDrawAmount", "withdrawAmount", "amount"],
        "status": [WITHDRAWAL_STATUS_LEGEND, "status"],
        "channel": ["Withdraw Payment Channels", "channel"],
        "update_time": ["updateTime", "update_time"],
    },
    "wallet": {
        "username": ["Game Name", "username"],
        "phone": ["userPhone", "phone"],
        "balance": ["changeAfter", "balance"],
        "update_time": ["updateTime", "update_time"],
    },
}
# Identity fields taken from any feed row for the users merge.
USER_ALIASES = {
    "phone": ["userPhone", "phone", "mobile"],
    "username": ["username", "nickName"],
    "update_time": ["updateTime", "update_time"],
}
# Widths of the ledger text fields.
LEDGER_WIDTH = {"username": 100, "phone": 20, "status": 50, "channel": 100}

# Cell texts that a spreadsheet reader treats as blank.
NA_MARKERS = ["NA", "N/A", "NULL", "null", "nan", "NaN", "None"]
# Text values the feed cleaner turns into NULL after trimming.
FEED_NULL_TEXT = ["None", "nan", "NaT"]
