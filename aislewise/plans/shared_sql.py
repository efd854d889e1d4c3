"""SQL fragments shared by the DuckDB reference queries."""

IN_TIMESTAMP_RANGE = "BETWEEN 0 AND 253402300799999"

UTC_DATETIME_STRING = f"strftime(epoch_ms(CASE WHEN ts_ms {IN_TIMESTAMP_RANGE} THEN ts_ms END), '%Y-%m-%d %H:%M:%S')"

EVENT_WEIGHT = "CASE event WHEN 'view' THEN 0.3 WHEN 'addtocart' THEN 0.7 ELSE 1.0 END"

FUNNEL_COUNTS = """count(*) AS total,
    count(*) FILTER (event = 'view') AS views,
    count(*) FILTER (event = 'addtocart') AS add_to_cart,
    count(*) FILTER (event = 'transaction') AS transactions"""

FUNNEL_METRICS = f"""{FUNNEL_COUNTS},
    transactions / total AS transactions_to_total,
    transactions / nullif(add_to_cart, 0) AS transactions_to_add_to_cart"""

VISITOR_COUNTS = (
    "(SELECT visitorid, count(*) AS counted_events FROM shop_events GROUP BY 1)"
)

HAS_VISITOR_AND_ITEM = "visitorid IS NOT NULL AND itemid IS NOT NULL"

RATINGS = f"""(
    SELECT visitorid, itemid, sum({EVENT_WEIGHT})::DOUBLE AS rating
    FROM shop_events WHERE {HAS_VISITOR_AND_ITEM} GROUP BY 1, 2)"""

CATEGORY_PARENTS = """(
    SELECT categoryid, min(parentid) AS parentid
    FROM category_tree WHERE categoryid IS NOT NULL GROUP BY 1)"""


def category_paths_sql(parents_sql: str) -> str:
    """Build a recursive subquery of the categories reachable from a root, with their paths."""
    return f"""(
    WITH RECURSIVE parents AS {parents_sql}, reached AS (
        SELECT categoryid, categoryid AS ancestorid, [categoryid] AS path
        FROM parents WHERE parentid IS NULL
        UNION ALL
        SELECT p.categoryid, r.ancestorid, list_append(r.path, p.categoryid)
        FROM parents p JOIN reached r ON p.parentid = r.categoryid)
    SELECT * FROM reached)"""


CATEGORY_PATHS = category_paths_sql(CATEGORY_PARENTS)

CATEGORY_SNAPSHOTS = """(
    SELECT ts_ms, itemid, try_cast(value AS BIGINT) AS categoryid FROM item_properties
    WHERE property = 'categoryid' AND regexp_full_match(value, '[0-9]{1,18}'))"""

EVENTS_WITH_CATEGORY = f"""(
    SELECT e.*, (
        SELECT s.categoryid FROM {CATEGORY_SNAPSHOTS} s
        WHERE s.itemid = e.itemid AND s.ts_ms < e.ts_ms
        ORDER BY s.ts_ms DESC, s.categoryid DESC LIMIT 1) AS categoryid
    FROM shop_events e)"""

EVENTS_WITH_ROOT_CATEGORY = (
    f"(SELECT * FROM {EVENTS_WITH_CATEGORY} JOIN {CATEGORY_PATHS} USING (categoryid))"
)


def _valid_vectors_sql(table: str, id_column: str, alias: str) -> str:
    return f"""(
    SELECT {id_column}, features::DOUBLE[] AS {alias} FROM {table}
    WHERE len(features) = 20 AND len([x FOR x IN features IF isfinite(x)]) = 20)"""


VISITOR_VECTORS = _valid_vectors_sql("visitor_factors", "visitorid", "taste")
ITEM_VECTORS = _valid_vectors_sql("item_factors", "itemid", "traits")

PREDICTIONS = f"""(
    SELECT visitorid, itemid, rating, list_dot_product(taste, traits) AS prediction
    FROM {RATINGS} JOIN {VISITOR_VECTORS} USING (visitorid) JOIN {ITEM_VECTORS} USING (itemid))"""

EVENT_FIELDS = ("ts_ms", "visitorid", "event", "itemid", "transactionid")
PROPERTY_FIELDS = ("ts_ms", "itemid", "property", "value")
CATEGORY_FIELDS = ("categoryid", "parentid")

_TEXT_FIELDS = ("event", "property", "value")


def parse_csv_sql(source_sql: str, line_column: str, fields: tuple[str, ...]) -> str:
    """Build a subquery that parses ``line_column`` into typed ``fields`` and an ``accepted`` flag.

    All parsed fields are null for rejected lines.
    """
    pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(fields)) + "$"
    unquote_exprs = ", ".join(
        f"""nullif(nullif(CASE WHEN starts_with(raw.{name}, '"')
            THEN replace(raw.{name}[2:-2], '""', '"') ELSE raw.{name} END, ''), 'NA') AS {name}"""
        for name in fields
    )
    numeric_fields = [name for name in fields if name not in _TEXT_FIELDS]
    numeric_checks = (
        f"coalesce(regexp_full_match({name}, '-?[0-9]{{1,18}}'), true)"
        for name in numeric_fields
    )
    cast_exprs = ", ".join(
        f"(CASE WHEN accepted THEN {name} END)::{'BIGINT' if name in numeric_fields else 'TEXT'} AS {name}"
        for name in fields
    )
    return f"""(
    SELECT * EXCLUDE (raw) REPLACE ({cast_exprs}) FROM (
        SELECT *, coalesce(regexp_matches({line_column}, '{pattern}'), false) AND {" AND ".join(numeric_checks)}
            AS accepted
        FROM (SELECT *, {unquote_exprs} FROM (
            SELECT *, regexp_extract({line_column}, '{pattern}', {list(fields)}) AS raw FROM {source_sql}))))"""


def parsed_lines_sql(table: str, fields: tuple[str, ...]) -> str:
    """Build a subquery that parses a table of CSV lines, skipping headers and empty lines."""
    return parse_csv_sql(
        f"(SELECT * FROM {table} WHERE line_no <> 1 AND line <> '')", "line", fields
    )


def valid_records_sql(table: str, fields: tuple[str, ...]) -> str:
    """Build a subquery that selects the valid records from a table of CSV lines."""
    return f"(SELECT {', '.join(fields)} FROM {parsed_lines_sql(table, fields)} WHERE accepted)"


def topic_records_sql(topic: str, fields: tuple[str, ...]) -> str:
    """Build a subquery of a topic's valid, deduplicated messages with a ``deliveries`` count."""
    deduplicated_sql = f"""(
    SELECT topic, shard, offset_no, arrived_ms, payload, count(*) AS deliveries
    FROM topic_messages WHERE topic = '{topic}' GROUP BY ALL)"""
    return f"(SELECT * FROM {parse_csv_sql(deduplicated_sql, 'payload', fields)} WHERE accepted)"
