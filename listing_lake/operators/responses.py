"""Stored API responses: parsing, item extraction, paging and crawl audits.

Every response body is parsed once into variants (``data`` and ``paging``
keep their JSON types), so the same typing rules as the bronze read apply
to the items, and no body ever needs a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import json_values as jv
from listing_lake.functions.schemas import (
    BRONZE_FIELDS,
    INTENDED_FIELD_MAP,
    PAGE_SIZE,
)
from listing_lake.functions.text import text_key
from listing_lake.operators.brands import brand_key_sql, with_brand_key
from listing_lake.operators.computed import with_computed

_BODY_SCHEMA = "data: variant, paging: variant"

OK_STATUS = 200


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Adds ``_doc`` (parsed body) and ``parsed`` (complete JSON object)."""
    doc = jv.parse_object(pages.sparkSession, F.col("body"), _BODY_SCHEMA)
    return with_computed(pages, {"_doc": doc}).withColumn("parsed", F.col("_doc").isNotNull())


def _items(doc: Column) -> Column:
    return F.try_variant_get(doc["data"], "$", "array<variant>")


def _paging_int(doc: Column, key: str) -> Column:
    """An integral paging value (``81`` or ``81.0``) as a bigint, else null."""
    v = F.try_variant_get(doc["paging"], f"$.{key}", "variant")
    t = jv.json_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(t == "integer", F.try_variant_get(v, "$", "bigint"))
        .when((t == "fractional") & (as_double == F.floor(as_double)), F.try_variant_get(v, "$", "bigint"))
    )


def parse_response_pages(pages: DataFrame) -> DataFrame:
    """Per fetch: whether the body parsed, its item count and raw paging."""
    p = with_parsed_body(pages.select("fetch_id", "body"))
    ok = F.col("parsed")
    return p.select(
        "fetch_id",
        "parsed",
        F.when(ok, F.size(_items(F.col("_doc")))).cast("int").alias("n_items"),
        F.when(ok, _paging_int(F.col("_doc"), "current_page")).alias("current_page"),
        F.when(ok, _paging_int(F.col("_doc"), "total")).alias("total"),
    )


def explode_items(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``data`` of every parseable body, with its
    0-based ``item_index``; none for a missing, null or empty array."""
    p = with_parsed_body(pages.select(*keep, "body")).where(F.col("parsed"))
    return p.select(
        *keep, F.posexplode(_items(F.col("_doc"))).alias("item_index", "item")
    ).withColumn("item_index", F.col("item_index").cast("int"))


def item_fields(item: Column, literal: Column, field_map: dict[str, str] = INTENDED_FIELD_MAP) -> list[Column]:
    """The bronze fields of an ``item`` variant that ``field_map`` gives a JSON
    path for, typed by the bronze rules.  Numbers in text fields come from
    ``literal`` where the parser may have changed them."""
    kinds = {name: kind for name, kind in BRONZE_FIELDS if name in field_map}
    typed = {name: jv.typed(F.try_variant_get(item, field_map[name], "variant"), kind) for name, kind in kinds.items()}
    return [
        (F.coalesce(literal[name], typed[name]) if kind == jv.TEXT else typed[name]).alias(name)
        for name, kind in kinds.items()
    ]


def with_literals(parsed: DataFrame, field_map: dict[str, str], items: Column | None = None) -> DataFrame:
    """Adds ``_literals``: per item the written numbers of text fields, null
    for bodies without such a number.  Text fields are top-level keys.
    ``items`` is the unpacked data array where the caller has it."""
    paths = {name: field_map[name] for name, kind in BRONZE_FIELDS if kind == jv.TEXT and name in field_map}
    changed = F.exists(_items(F.col("_doc")) if items is None else items, lambda item: F.exists(
        F.array(*[jv.needs_literal(F.try_variant_get(item, path, "variant")) for path in paths.values()]), lambda x: x
    ))
    keys = {name: path.removeprefix("$.") for name, path in paths.items()}
    return parsed.withColumn("_literals", jv.number_literals(F.when(changed, F.col("body")), keys, "data"))


def extract_records(
    pages: DataFrame,
    field_map: dict[str, str] = INTENDED_FIELD_MAP,
    keep: tuple[str, ...] = ("fetch_id",),
) -> DataFrame:
    """Nine-field product records from every item of every parseable body."""
    parsed = with_parsed_body(pages.select(*keep, "body")).where(F.col("parsed"))
    unpacked = with_computed(parsed.select(*keep, "body", "_doc"), {"_data": _items(F.col("_doc"))})
    items = with_literals(unpacked, field_map, F.col("_data")).select(
        *keep, "_literals", F.posexplode("_data").alias("item_index", "item")
    ).withColumn("literal", F.get("_literals", F.col("item_index")))
    return items.select(
        *keep, F.col("item_index").cast("int").alias("item_index"), *item_fields(F.col("item"), F.col("literal"), field_map)
    )


def page_counts(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The crawler's paging arithmetic per parseable response: current page
    (default 1), total (default 0) and ``total // page_size + 1`` pages."""
    p = with_parsed_body(pages.select("fetch_id", "crawl_id", "body")).where(
        F.col("parsed")
    )
    current = F.coalesce(_paging_int(F.col("_doc"), "current_page"), F.lit(1).cast("bigint"))
    total = F.coalesce(_paging_int(F.col("_doc"), "total"), F.lit(0).cast("bigint"))
    return p.select(
        "fetch_id",
        "crawl_id",
        current.alias("current_page"),
        total.alias("total"),
        (F.floor(total / F.lit(page_size)) + 1).cast("bigint").alias("pages"),
    )


def next_page_requests(pages: DataFrame, url_prefix: str) -> DataFrame:
    """The follow-up request of every response that is not on the last page.
    The prefix is used verbatim (it may contain percent signs)."""
    c = page_counts(pages)
    nxt = F.col("current_page") + 1
    return c.where(F.col("current_page") < F.col("pages")).select(
        "fetch_id",
        "crawl_id",
        nxt.alias("next_page"),
        F.concat(F.lit(url_prefix), nxt.cast("string")).alias("url"),
    )


def usable_fetches(pages: DataFrame, cols: list[str]) -> DataFrame:
    """Fetches with status 200 and a body that is a JSON object."""
    p = with_parsed_body(pages.select(*cols, "http_status", "body"))
    return p.where((F.col("http_status") == OK_STATUS) & F.col("parsed"))


def latest_response_per_page(pages: DataFrame) -> DataFrame:
    """Per (crawl, page): the usable fetch with the largest fetch_id."""
    u = usable_fetches(pages, ["crawl_id", "page", "fetch_id", "fetched_at"])
    best = F.max(F.struct("fetch_id", "fetched_at"))
    return u.groupBy("crawl_id", "page").agg(best.alias("b")).select(
        "crawl_id", "page", "b.fetch_id", "b.fetched_at"
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """The api_pages rows chosen by :func:`latest_response_per_page`."""
    chosen = latest_response_per_page(pages).select("fetch_id")
    return pages.join(chosen, "fetch_id", "left_semi")


def crawl_records(
    pages: DataFrame, crawl_id: str, field_map: dict[str, str] = INTENDED_FIELD_MAP
) -> DataFrame:
    """Records of one crawl: status 200, parseable, last fetch per page.
    Each body is parsed once; the records of every page's newest usable
    document are kept by an aggregation."""
    one = pages.where(F.col("crawl_id") == F.lit(crawl_id))
    return document_items(latest_documents(one, [], field_map), []).drop("_place")


def latest_documents(pages: DataFrame, keep: list[str], field_map: dict[str, str] = INTENDED_FIELD_MAP) -> DataFrame:
    """Per (crawl, page) the records of the usable fetch with the largest
    fetch_id, with its ``keep`` columns.  Each body is parsed once.

    Only the fields of ``field_map`` are taken from the items, and before pages
    are compared: sorting and shuffling whole documents would take many times
    the memory.
    """
    usable = with_computed(usable_fetches(pages, ["crawl_id", "page", "fetch_id", *keep]), {"_data": _items(F.col("_doc"))})
    record = lambda item, place: F.struct(*item_fields(item, F.get("_literals", place), field_map))
    records = with_computed(
        with_literals(usable, field_map, F.col("_data")), {"_records": F.transform("_data", record)}
    )
    page = F.struct(*keep, "_records")
    return records.select("crawl_id", "page", "fetch_id", page.alias("_page")).groupBy("crawl_id", "page").agg(
        F.max_by("_page", "fetch_id").alias("_page")
    ).select("crawl_id", "page", "_page.*")


def document_items(documents: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of :func:`latest_documents`, with its ``_place``."""
    return documents.select(*keep, F.posexplode("_records").alias("_place", "_record")).select(
        *keep, "_place", "_record.*")


def fields(*names: str) -> dict[str, str]:
    """The JSON paths of some of the bronze fields."""
    return {name: INTENDED_FIELD_MAP[name] for name in names}


def crawl_yield_by_page(pages: DataFrame) -> DataFrame:
    """Per crawled page its distinct products, and those that no earlier page
    of any crawl had.  Crawls are ordered by their first fetch."""
    documents = latest_documents(pages, ["search_term"], fields("product_id"))
    starts = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("_start"))
    found = document_items(documents, ["crawl_id", "page"]).select("crawl_id", "page", "product_id")
    found = found.where(F.col("product_id").isNotNull()).distinct()
    first = found.join(starts, "crawl_id").groupBy("product_id").agg(
        F.min(F.struct("_start", "crawl_id", "page")).alias("_first")
    )
    new = first.groupBy("_first.crawl_id", "_first.page").agg(F.count(F.lit(1)).alias("_new"))
    listed = found.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("_products"))
    zero = F.lit(0).cast("bigint")
    return (
        documents.select("crawl_id", "page", text_key(F.col("search_term")).alias("term_key"))
        .join(listed, ["crawl_id", "page"], "left").join(new, ["crawl_id", "page"], "left")
        .select("crawl_id", "page", "term_key", F.coalesce("_products", zero).alias("products"),
                F.coalesce("_new", zero).alias("new_products"))
    )


def crawl_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per crawl: pages promised by paging, pages fetched, the missing page
    numbers as ranges and whether the crawl is complete.  Bodies are parsed
    once; a crawl has one range more than fetched pages at most, whatever
    total its responses promise."""
    crawls = pages.select("crawl_id").distinct()
    good = usable_fetches(pages, ["crawl_id", "page"])
    total = F.coalesce(_paging_int(F.col("_doc"), "total"), F.lit(0).cast("bigint"))
    promised = (F.floor(total / F.lit(page_size)) + 1).cast("bigint")
    per_page = good.groupBy("crawl_id", "page").agg(F.max(promised).alias("pages"))
    per_crawl = per_page.groupBy("crawl_id").agg(
        F.max("pages").alias("expected_pages"),
        F.count(F.lit(1)).alias("fetched_pages"),
        F.sort_array(F.collect_list(F.col("page").cast("bigint"))).alias("_fetched"),
    )
    end = F.col("expected_pages") + 1
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0).cast("bigint")), "_fetched"), F.concat("_fetched", F.array(end)),
        lambda before, after: F.struct(
            (F.greatest(before, F.lit(0)) + 1).alias("first"), (F.least(after, end) - 1).alias("last")),
    )
    missing = F.coalesce(F.filter(gaps, lambda gap: gap["first"] <= gap["last"]), F.array().cast(
        "array<struct<first: bigint, last: bigint>>"))
    return crawls.join(per_crawl, "crawl_id", "left").select(
        "crawl_id",
        "expected_pages",
        F.coalesce(F.col("fetched_pages"), F.lit(0)).cast("bigint").alias("fetched_pages"),
        missing.alias("missing_pages"),
    ).withColumn("complete", (F.size("missing_pages") == 0) & F.col("expected_pages").isNotNull())


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Per crawl and status: fetches, pages, retried pages of the crawl and
    truncated 200 bodies."""
    p = with_parsed_body(pages.select("crawl_id", "page", "http_status", "body"))
    truncated = (F.col("http_status") == OK_STATUS) & F.col("body").isNotNull() & ~F.col("parsed")
    per_status = p.groupBy("crawl_id", "http_status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("page").alias("pages"),
        F.count_if(truncated).alias("truncated"),
    )
    retried = (
        pages.groupBy("crawl_id", "page").count().where(F.col("count") > 1)
        .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("retried_pages"))
    )
    return per_status.join(retried, "crawl_id", "left").select(
        "crawl_id",
        "http_status",
        "fetches",
        "pages",
        F.coalesce(F.col("retried_pages"), F.lit(0)).cast("bigint").alias("retried_pages"),
        "truncated",
    )


def response_key_profile(pages: DataFrame) -> DataFrame:
    """Per top-level item key and JSON type: how many items have it."""
    items = explode_items(pages, ["fetch_id"])
    kv = items.select(
        F.explode(F.try_variant_get(F.col("item"), "$", "map<string,variant>")).alias(
            "key_name", "value"
        )
    )
    return kv.groupBy("key_name", jv.json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("items")
    )


def search_term_summary(pages: DataFrame) -> DataFrame:
    """Per normalized search term: crawls, good pages and distinct products."""
    keyed = pages.withColumn("term_key", text_key(F.col("search_term")))
    crawls = keyed.groupBy("term_key").agg(F.count_distinct("crawl_id").alias("crawls"))
    good = with_literals(usable_fetches(keyed, ["term_key", "crawl_id", "page"]), INTENDED_FIELD_MAP)
    found = good.select(
        "term_key", "crawl_id", "page", "_literals", F.posexplode_outer(_items(F.col("_doc"))).alias("_place", "item")
    ).withColumn("literal", F.get("_literals", F.col("_place")))
    product_id = item_fields(F.col("item"), F.col("literal"), fields("product_id"))
    counts = found.select("term_key", "crawl_id", "page", *product_id).groupBy("term_key").agg(
        F.count_distinct("crawl_id", "page").alias("good_pages"), F.count_distinct("product_id").alias("products")
    )
    return (
        crawls.join(counts, "term_key", "left")
        .select(
            "term_key",
            "crawls",
            F.coalesce(F.col("good_pages"), F.lit(0)).cast("bigint").alias("good_pages"),
            F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        )
    )


def brand_share_of_search(pages: DataFrame) -> DataFrame:
    """Each brand's share of result slots per search term, over the chosen
    response of every crawled page."""
    items = document_items(latest_documents(pages, ["search_term"], fields("brand_name")), ["search_term"])
    raw = items.groupBy("search_term", "brand_name").agg(
        F.count(F.lit(1)).alias("slots")
    )
    slots = with_brand_key(raw).groupBy(text_key(F.col("search_term")).alias("term_key"), "brand_key").agg(
        F.sum("slots").alias("slots")
    )
    totals = slots.groupBy("term_key").agg(F.sum("slots").alias("_term_slots"))
    return slots.join(totals, "term_key").select(
        "term_key",
        "brand_key",
        "slots",
        (F.col("slots") / F.col("_term_slots")).alias("share"),
    )


# Reference SQL (DuckDB dialect) over an ``api_pages`` view.

_PARSED_PAGES_SQL = """
SELECT *,
  coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parsed
FROM api_pages
"""


def _paging_int_sql(key: str) -> str:
    path = f"'$.paging.{key}'"
    value = f"TRY_CAST(json_extract(body, {path}) AS DOUBLE)"
    return (f"CASE WHEN parsed AND json_type(body, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract(body, {path}) AS BIGINT) "
            f"WHEN parsed AND json_type(body, {path}) = 'DOUBLE' AND {value} = floor({value}) "
            f"THEN CAST({value} AS BIGINT) END")


PARSE_RESPONSE_PAGES_SQL = f"""
SELECT fetch_id, parsed,
  CASE WHEN parsed AND json_type(body, '$.data') = 'ARRAY'
       THEN CAST(json_array_length(body, '$.data') AS INTEGER) END AS n_items,
  {_paging_int_sql('current_page')} AS current_page,
  {_paging_int_sql('total')} AS total
FROM ({_PARSED_PAGES_SQL})
"""

PAGE_COUNTS_SQL = f"""
SELECT fetch_id, crawl_id, coalesce(current_page, 1) AS current_page,
  coalesce(total, 0) AS total,
  CAST(floor(coalesce(total, 0) / 40) + 1 AS BIGINT) AS pages
FROM (SELECT fetch_id, crawl_id, {_paging_int_sql('current_page')} AS current_page,
        {_paging_int_sql('total')} AS total
      FROM ({_PARSED_PAGES_SQL}) WHERE parsed)
"""

PAGE_COUNT_PER_RESPONSE_SQL = f"""
SELECT fetch_id, current_page, total, pages FROM ({PAGE_COUNTS_SQL})
"""

LATEST_RESPONSE_PER_PAGE_SQL = f"""
SELECT crawl_id, page, max(fetch_id) AS fetch_id, arg_max(fetched_at, fetch_id) AS fetched_at
FROM ({_PARSED_PAGES_SQL}) WHERE http_status = 200 AND parsed GROUP BY crawl_id, page
"""

FETCH_STATUS_SUMMARY_SQL = f"""
WITH retried AS (
  SELECT crawl_id, count(*) FILTER (WHERE n > 1) AS retried_pages
  FROM (SELECT crawl_id, page, count(*) AS n FROM api_pages GROUP BY ALL) GROUP BY crawl_id)
SELECT p.crawl_id, p.http_status, count(*) AS fetches, count(DISTINCT p.page) AS pages,
  any_value(r.retried_pages) AS retried_pages,
  count(*) FILTER (WHERE p.http_status = 200 AND p.body IS NOT NULL AND NOT p.parsed) AS truncated
FROM ({_PARSED_PAGES_SQL}) p JOIN retried r USING (crawl_id)
GROUP BY p.crawl_id, p.http_status
"""

CRAWL_COMPLETENESS_SQL = f"""
WITH good AS (SELECT c.crawl_id, p.page, c.pages FROM ({PAGE_COUNTS_SQL}) c
              JOIN api_pages p USING (fetch_id) WHERE p.http_status = 200),
e AS (SELECT crawl_id, max(pages) AS expected_pages, count(DISTINCT page) AS fetched_pages FROM good GROUP BY crawl_id),
known AS (SELECT DISTINCT crawl_id, page FROM good UNION ALL SELECT crawl_id, greatest(expected_pages, 0) + 1 FROM e),
gaps AS (SELECT crawl_id, greatest(lag(page, 1, 0) OVER (PARTITION BY crawl_id ORDER BY page), 0) + 1 AS first,
           least(page, expected_pages + 1) - 1 AS last FROM known JOIN e USING (crawl_id)),
m AS (SELECT crawl_id, list({{'first': first, 'last': last}} ORDER BY first) AS missing
      FROM gaps WHERE first <= last GROUP BY crawl_id)
SELECT c.crawl_id, e.expected_pages, coalesce(e.fetched_pages, 0) AS fetched_pages,
  coalesce(m.missing, []) AS missing_pages, e.expected_pages IS NOT NULL AND m.missing IS NULL AS complete
FROM (SELECT DISTINCT crawl_id FROM api_pages) c LEFT JOIN e USING (crawl_id) LEFT JOIN m USING (crawl_id)
"""


def _typed_item_sql(path: str, kind: str) -> str:
    """One bronze field of ``item`` typed by the bronze rules, in DuckDB SQL."""
    t = f"json_type(item, '{path}')"
    v = f"json_extract(item, '{path}')"
    s = f"json_extract_string(item, '{path}')"
    if kind == "text":
        return f"CASE WHEN {t} IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN {s} END"
    if kind == "double":
        return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) "
                f"WHEN {t} = 'VARCHAR' AND {s} = 'NaN' THEN CAST('NaN' AS DOUBLE) END")
    return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({v} AS INTEGER) END"


def extract_records_sql(paths: dict[str, str]) -> str:
    """Reference SQL of :func:`extract_records` for DuckDB JSON paths."""
    fields = ",\n  ".join(
        f"{_typed_item_sql(paths[name], kind)} AS {name}" for name, kind in BRONZE_FIELDS
    )
    return f"""
WITH p AS (SELECT fetch_id, body FROM ({_PARSED_PAGES_SQL})
           WHERE parsed AND json_type(body, '$.data') = 'ARRAY'),
i AS (SELECT fetch_id, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS item_index FROM p),
items AS (SELECT fetch_id, CAST(item_index AS INTEGER) AS item_index,
            json_extract(body, '$.data[' || item_index || ']') AS item FROM i)
SELECT fetch_id, item_index,
  {fields}
FROM items
"""


# DuckDB JSON paths of the two field maps.
INTENDED_PATHS_SQL = {
    "product_id": "$.id", "name": "$.name", "brand_name": "$.brand_name", "price": "$.price",
    "original_price": "$.original_price", "available": "$.availability",
    "rating_average": "$.rating_average", "review_count": "$.review_count",
    "quantity_sold": "$.quantity_sold.value",
}
LITERAL_PATHS_SQL = dict(
    INTENDED_PATHS_SQL, available='$."availability "', quantity_sold='$."quantity_sold.value"'
)

EXTRACT_LISTING_RECORDS_SQL = extract_records_sql(INTENDED_PATHS_SQL)
EXTRACT_RECORDS_LITERAL_KEYS_SQL = extract_records_sql(LITERAL_PATHS_SQL)

_TERM_KEYED_SQL = """
SELECT fetch_id, crawl_id, page,
  lower(regexp_replace(trim(nfc_normalize(search_term)), '\\s+', ' ', 'g')) AS term_key
FROM api_pages
"""

SEARCH_TERM_SUMMARY_SQL = f"""
WITH k AS ({_TERM_KEYED_SQL}),
good AS (SELECT k.* FROM k JOIN ({_PARSED_PAGES_SQL}) p USING (fetch_id)
         WHERE p.parsed AND p.http_status = 200),
rec AS (SELECT g.term_key, r.product_id FROM ({EXTRACT_LISTING_RECORDS_SQL}) r
        JOIN good g USING (fetch_id)),
c AS (SELECT term_key, count(DISTINCT crawl_id) AS crawls FROM k GROUP BY term_key),
gp AS (SELECT term_key, count(DISTINCT crawl_id || '|' || CAST(page AS VARCHAR)) AS good_pages
       FROM good GROUP BY term_key),
pr AS (SELECT term_key, count(DISTINCT product_id) AS products FROM rec GROUP BY term_key)
SELECT c.term_key, c.crawls, coalesce(gp.good_pages, 0) AS good_pages,
  coalesce(pr.products, 0) AS products
FROM c LEFT JOIN gp USING (term_key) LEFT JOIN pr USING (term_key)
"""

BRAND_SHARE_OF_SEARCH_SQL = f"""
WITH k AS ({_TERM_KEYED_SQL}),
rec AS (SELECT k.term_key, {brand_key_sql('r.brand_name')} AS brand_key
        FROM ({EXTRACT_LISTING_RECORDS_SQL}) r
        JOIN ({LATEST_RESPONSE_PER_PAGE_SQL}) l USING (fetch_id)
        JOIN k USING (fetch_id)),
s AS (SELECT term_key, brand_key, count(*) AS slots FROM rec GROUP BY ALL)
SELECT term_key, brand_key, slots,
  CAST(slots AS DOUBLE) / sum(slots) OVER (PARTITION BY term_key) AS share
FROM s
"""


def crawl_latency_report(pages: DataFrame) -> DataFrame:
    """Per crawl: its search term, first and last fetch, duration, attempts
    per page, failed attempts and pages with a usable response, to size
    crawl windows and retry budgets."""
    from listing_lake.functions.dates import seconds_between

    p = with_parsed_body(pages.select("crawl_id", "search_term", "page", "fetched_at", "http_status", "body"))
    good = (F.col("http_status") == OK_STATUS) & F.col("parsed")
    agg = p.groupBy("crawl_id").agg(
        F.min("search_term").alias("search_term"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("page").alias("pages"),
        F.count_if(~good).alias("failed_fetches"),
        F.count_distinct(F.when(good, F.col("page"))).alias("good_pages"),
    )
    return agg.select(
        "crawl_id",
        "search_term",
        "first_fetch",
        "last_fetch",
        seconds_between(F.col("last_fetch"), F.col("first_fetch")).alias("duration_seconds"),
        "fetches",
        "pages",
        (F.col("fetches") / F.col("pages")).alias("attempts_per_page"),
        "failed_fetches",
        "good_pages",
    )


CRAWL_LATENCY_REPORT_SQL = f"""
SELECT crawl_id, min(search_term) AS search_term, min(fetched_at) AS first_fetch,
  max(fetched_at) AS last_fetch,
  (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1000000.0 AS duration_seconds,
  count(*) AS fetches, count(DISTINCT page) AS pages,
  CAST(count(*) AS DOUBLE) / count(DISTINCT page) AS attempts_per_page,
  count(*) FILTER (WHERE NOT (http_status = 200 AND parsed)) AS failed_fetches,
  count(DISTINCT page) FILTER (WHERE http_status = 200 AND parsed) AS good_pages
FROM ({_PARSED_PAGES_SQL}) GROUP BY crawl_id
"""
