"""Table schemas and the fixed value lists the jobs depend on."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Customer profile snapshots: a row per customer per snapshot, 15 columns.
PROFILE_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("birth_time", LongType()),
    StructField("gender", StringType()),
    StructField("contact_loc", StringType()),
    StructField("contact_code", StringType()),
    StructField("register_loc", StringType()),
    StructField("register_code", StringType()),
    StructField("start_time", LongType()),
    StructField("aum", DoubleType()),
    StructField("net_profit", DoubleType()),
    StructField("credit_card_flag", StringType()),
    StructField("loan_flag", StringType()),
    StructField("deposit_flag", StringType()),
    StructField("wealth_flag", StringType()),
    StructField("partition_time", LongType()),
])

# Bank events: the actor / action / object / channel envelope shared by all feeds.
EVENT_SCHEMA = StructType([
    StructField("actor_type", StringType()),
    StructField("actor_id", StringType()),
    StructField("action_type", StringType()),
    StructField("action_time", LongType()),
    StructField("object_type", StringType()),
    StructField("object_id", StringType()),
    StructField("channel_type", StringType()),
    StructField("channel_id", StringType()),
    StructField("attrs", StringType()),
    StructField("theme", StringType()),
    StructField("partition_time", LongType()),
])

PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The four event feeds, by theme value, in the order their counts are reported.
THEMES = ["cc_txn", "atm", "cti", "mybank"]

# Folder name of each feed in raw event drops (the card feed folder is spelled without "_").
FEED_FOLDERS = {"cc_txn": "cctxn", "atm": "atm", "cti": "cti", "mybank": "mybank"}

# Product flags of the profile, with the short names used in status columns.
PROFILE_PRODUCTS = [
    ("cc", "credit_card_flag"),
    ("loan", "loan_flag"),
    ("deposit", "deposit_flag"),
    ("wealth", "wealth_flag"),
]

# Seconds between 1900-01-01 and 1970-01-01 (UTC): bank times count from 1900.
EPOCH_1900_OFFSET = 2_208_988_800

# The 24 product flags of the holdings file, in the order of its header.
HOLDINGS_FLAGS = [
    "ind_ahor_fin_ult1", "ind_aval_fin_ult1", "ind_cco_fin_ult1", "ind_cder_fin_ult1",
    "ind_cno_fin_ult1", "ind_ctju_fin_ult1", "ind_ctma_fin_ult1", "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1", "ind_deco_fin_ult1", "ind_deme_fin_ult1", "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1", "ind_fond_fin_ult1", "ind_hip_fin_ult1", "ind_plan_fin_ult1",
    "ind_pres_fin_ult1", "ind_reca_fin_ult1", "ind_tjcr_fin_ult1", "ind_valo_fin_ult1",
    "ind_viv_fin_ult1", "ind_nomina_ult1", "ind_nom_pens_ult1", "ind_recibo_ult1",
]

# Field positions in a holdings line: reporting date, customer number, join date.
HOLDINGS_DATE_FIELD = 0
HOLDINGS_CUSTOMER_FIELD = 1
HOLDINGS_JOIN_DATE_FIELD = 6
# A well-formed line has 48 fields; a quoted comma in the province name makes 49.
HOLDINGS_WIDTHS = (48, 49)

# Payload paths the jobs read, as (output column, JSON object, member).
PAYLOAD_PATHS = [
    ("card_level", "channel", "card_level"),
    ("trans_type", "action", "trans_type"),
    ("address_zipcode", "channel", "address_zipcode"),
    ("target_acct_nbr", "object", "target_acct_nbr"),
]
