"""Declared schemas for the case database tables, logs and session snapshots."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(15, 2)


def _build_schema(
    columns: str,
    *,
    longs: str = "",
    integers: str = "",
    amounts: str = "",
    times: str = "",
) -> StructType:
    """Build a schema from whitespace-separated column names in storage order. Types default to string."""
    columns_by_type = {
        LongType(): longs,
        IntegerType(): integers,
        AMOUNT_TYPE: amounts,
        TimestampNTZType(): times,
    }
    column_types = {
        name: data_type
        for data_type, names in columns_by_type.items()
        for name in names.split()
    }
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in columns.split()
        ]
    )


# One row per entity.
ENT = _build_schema(
    """tinsid extrdt tin tinfs tintt tp tp2 tpctrl street city state zipcde casecode subcode rwms totassd
    assngrp tottouch tothrs caseind ageind lfiind ldind pdtind rptind selind pyrind fr1120 fr1065 assncff
    dvictcd inspcind errfdind fmslvind ia_rejdt lgcorpcd cepcd bodcd bodclcd status closedt risk predcd
    assnque wihrs witouch l903 tstouch tshrs ccptouch ccphrs street2 fedconind theftind country oicaccyr
    llcind ccnipselectcd foreignpostalcd forprovincecntry pred_updt_cyc cobra frvls dt_oa dt_poa prgname1
    prgname2 modelrank hinfind fedempind irsempind fatcaind dt_dod agi_amt tpi_amt agi_tpi_tx_yr
    prvsubcode agi_tpi_ind grade arisk""",
    longs="tinsid tin zipcde",
    integers="""tinfs tintt tottouch pyrind risk witouch tstouch ccptouch oicaccyr pred_updt_cyc
    agi_tpi_tx_yr grade""",
    amounts="totassd tothrs wihrs tshrs ccphrs agi_amt tpi_amt",
    times="extrdt assngrp assncff ia_rejdt closedt assnque dt_oa dt_poa dt_dod",
)

# Legacy replica of the entity table, without the surrogate key.
ENT_REPLICA = StructType(
    [field for field in ENT if field.name not in ("tinsid", "grade", "arisk")]
)

# One row per activity on an entity.
ENTACT = _build_schema(
    """actsid roid aroid tin tintt tinfs mft cc tc actdt period extrdt amount code subcode typcd rtnsec
    dispcode grpind form809 rptcd typeid tsactcd""",
    longs="actsid roid aroid tin",
    integers="tintt tinfs mft cc tc",
    amounts="amount",
    times="actdt period extrdt",
)

# Assignment history (the trail): one row per extracted version of an assignment.
TRANTRAIL = _build_schema(
    """row_id tinsid roid proid zipcde org segind status naicscd extrdt assnro assnfld closedt xxdt initdt
    lsttouch tdacnt tdicnt emptouch cc fldhrs emphrs hrs""",
    longs="row_id tinsid roid proid zipcde",
    integers="tdacnt tdicnt emptouch cc",
    amounts="fldhrs emphrs hrs",
    times="extrdt assnro assnfld closedt xxdt initdt lsttouch",
)

# One row per module of an entity.
ENTMOD = _build_schema(
    "emodsid status mft selcode period duedt roid assndt",
    longs="emodsid roid",
    integers="mft selcode",
    times="period duedt assndt",
)

# Module balances.
DIALMOD = _build_schema(
    "modsid mft rectype dtper baldue",
    longs="modsid",
    integers="mft rectype",
    amounts="baldue",
    times="dtper",
)

# Lookup table of results from the database's stored rules: one row per rule and argument list.
RULE_LOOKUPS = _build_schema(
    "fn tinsid tin tinfs tintt status proid roid assncff assnro num_value date_value",
    longs="tinsid tin proid roid num_value",
    integers="tinfs tintt",
    times="assncff assnro date_value",
)

# Raw lines from CSV dumps of the assignment history.
TRAIL_EXTRACT = _build_schema("line_id file_name line", longs="line_id")

# One row per user and role.
ENTEMP = _build_schema(
    "seid roid elevel eactive primary_roid podcd title unix_login",
    longs="roid",
    integers="elevel",
)

# Change requests to rekey a role or update its login.
ROLE_CHANGES = _build_schema(
    "change_id requested_at seid old_roid new_roid new_unix_login",
    longs="change_id old_roid new_roid",
    times="requested_at",
)

# One row per log event from the file loaders.
BATCH_LOGS = _build_schema(
    "seq ts indexed_at index_name cluster_name namespace container_name pod raw",
    longs="seq",
    times="ts indexed_at",
)

# One row per database session in a snapshot.
SESSION_SNAPS = _build_schema(
    """inst_id snap_time sid serial username osuser machine program module action client_identifier status
    last_call_et logon_time sql_id event wait_class blocking_session""",
    longs="inst_id sid serial last_call_et blocking_session",
    times="snap_time logon_time",
)

SCHEMAS = {
    "ent": ENT,
    "ent_replica": ENT_REPLICA,
    "entact": ENTACT,
    "trantrail": TRANTRAIL,
    "entmod": ENTMOD,
    "dialmod": DIALMOD,
    "rule_lookups": RULE_LOOKUPS,
    "trail_extract": TRAIL_EXTRACT,
    "entemp": ENTEMP,
    "role_changes": ROLE_CHANGES,
    "batch_logs": BATCH_LOGS,
    "session_snaps": SESSION_SNAPS,
}

BUSINESS_KEY = ("tin", "tinfs", "tintt")

# Natural key of an activity. It is not unique and may contain nulls.
ACTIVITY_KEY = ("tinsid", "roid", "aroid", "mft", "period")

# Foreign key column in each table that references the entity table.
ENTITY_FOREIGN_KEYS = {
    "entact": "actsid",
    "trantrail": "tinsid",
    "entmod": "emodsid",
    "dialmod": "modsid",
}
