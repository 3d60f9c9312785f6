"""Static descriptions of the source tables: which columns become index
attributes, how legacy columns map to today's names, and the fixed formats
the published outputs depend on."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Attribute:
    """One index attribute: a label published in `attriname`, read from
    `column` of `table`."""

    label: str
    table: str
    column: str


# Daily index attribute map: label, source table, source column.
DAILY_ATTRIBUTES: tuple[Attribute, ...] = (
    Attribute("imei", "s_hardware", "imei"),
    Attribute("imsi", "s_hardware", "imsi"),
    Attribute("idNum", "s_profile", "idcard"),
    Attribute("bankCard", "s_profile", "bankcard"),
    Attribute("plateNum", "s_profile", "platenum"),
    Attribute("Name", "s_profile", "name"),
    Attribute("weixinNick", "s_vid", "wx"),
    Attribute("qq", "s_vid", "qq"),
    Attribute("taobaoNick", "s_vid", "taobao"),
    Attribute("weiboNick", "s_vid", "weibo"),
    Attribute("email", "s_vid", "email"),
)

# Backfill index attribute map over the legacy tables (16 entries; the
# account labels are read from both legacy account tables).
BACKFILL_ATTRIBUTES: tuple[Attribute, ...] = (
    Attribute("imei", "legacy_profile", "imei"),
    Attribute("imsi", "legacy_profile", "imsi"),
    Attribute("idNum", "legacy_profile", "id"),
    Attribute("bankCard", "legacy_profile", "bankcard"),
    Attribute("plateNum", "legacy_profile", "carnum"),
    Attribute("Name", "legacy_profile", "name"),
    Attribute("weixinNick", "legacy_usernames", "wx"),
    Attribute("qq", "legacy_usernames", "qq"),
    Attribute("taobaoNick", "legacy_usernames", "taobao"),
    Attribute("weiboNick", "legacy_usernames", "weibo"),
    Attribute("email", "legacy_usernames", "email"),
    Attribute("weixinNick", "legacy_usernames2", "wx"),
    Attribute("qq", "legacy_usernames2", "qq"),
    Attribute("taobaoNick", "legacy_usernames2", "taobao"),
    Attribute("weiboNick", "legacy_usernames2", "weibo"),
    Attribute("email", "legacy_usernames2", "email"),
)

# The four daily tables; each loads into the wide-column family of its name.
DAILY_TABLES: tuple[str, ...] = ("s_vid", "s_hardware", "s_profile", "s_passwd")
# Daily tables that feed the reverse index.
INDEX_TABLES: tuple[str, ...] = ("s_hardware", "s_profile", "s_vid")
LEGACY_TABLES: tuple[str, ...] = ("legacy_profile", "legacy_usernames", "legacy_usernames2")

KEY = "phonenum"
DAY = "day"
TIME = "time"
LEGACY_TIME = "updatetime"

# Legacy profile columns loaded as cells, as (legacy column, qualifier).
PROFILE_CELL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("name", "name"),
    ("gender", "gender"),
    ("age", "age"),
    ("birth", "birth"),
    ("company", "company"),
    ("address", "address"),
    ("bankcard", "bankcard"),
    ("salary", "salary"),
    ("capital", "asset"),
    ("carnum", "platenum"),
    ("vin", "vin"),
    ("id", "idcard"),
    ("telephone", "telephone"),
)

# Legacy account columns under today's names, per legacy table, as
# (legacy column, current name).  The two tables drifted apart.
ACCOUNT_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "legacy_usernames": (
        ("qq", "qq"), ("wx", "wx"), ("weibo", "weibo"), ("email", "email"),
        ("jd", "jd"), ("alipay", "alipay"), ("taobao", "taobao"),
        ("webstite", "website"), ("webaccount", "webaccount"),
        ("appname", "appname"), ("appcount", "appaccount"),
    ),
    "legacy_usernames2": (
        ("qq", "qq"), ("wx", "wx"), ("weibo", "weibo"), ("email", "email"),
        ("jd", "jd"), ("alipay", "alipay"), ("taobao", "taobao"),
        ("website", "website"), ("webaccount", "webaccount"),
        ("appname", "appname"), ("appacount", "appaccount"),
    ),
}

PROFILE_FAMILY = "s_profile"
ACCOUNT_FAMILY = "s_vid"

# Salting of the canonical key: a 13-character number starting with this
# prefix becomes "<last four>_<number>", 18 characters in all.
KEY_PREFIX = "861"
RAW_KEY_LENGTH = 13
SALT_LENGTH = 4
CANONICAL_KEY_LENGTH = 18

# Largest value the wide-column store accepts in one cell, in bytes.
MAX_CELL_BYTES = 20 * 1024 * 1024

# Subject of the index document schema in the registry.
INDEX_SUBJECT = "reverse_index"
