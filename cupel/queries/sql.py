"""Shared DuckDB SQL fragments for the reference statements that accompany the queries."""

CORE_COLUMNS = (
    "transaction_id, customer_id, product_category, transaction_amount, transaction_date, "
    "payment_method"
)
RECORD_COLUMNS = f"{CORE_COLUMNS}, customer_review, star_rating"
BRONZE_COLUMNS = f"{RECORD_COLUMNS}, _bronze_insert_ts"
RECORD_ORDER_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in RECORD_COLUMNS.split(", ")
)

INVALID_ID = "(transaction_id IS NULL)"
INVALID_AMOUNT = "coalesce(transaction_amount <= 0, true)"
INVALID_DATE = "coalesce(transaction_date > DATE '2025-12-31', false)"
RATING_MISMATCH = (
    "coalesce(customer_review_sentiment = 'negative' AND star_rating = 5, false)"
)
IS_VALID = f"(NOT ({INVALID_ID} OR {INVALID_AMOUNT} OR {INVALID_DATE}))"

FIELD_RULES = {
    "transaction_id_not_null": INVALID_ID,
    "transaction_amount_positive": INVALID_AMOUNT,
    "transaction_date_not_future": INVALID_DATE,
}
ALL_RULES = {**FIELD_RULES, "SEMANTIC_RATING_MISMATCH": RATING_MISMATCH}

LOAD_DAY = "_bronze_insert_ts::DATE"
LOAD_MONTH = "date_trunc('month', _bronze_insert_ts)::DATE"
REVIEW_TOKENS = r"list_transform(regexp_extract_all(customer_review, '[\pL'']+'), lambda w: lower(w))"

SILVER = f"(SELECT DISTINCT * FROM bronze_transactions WHERE {IS_VALID})"

LABELLED_EXAMPLES = """(
    SELECT * EXCLUDE (customer_review_sentiment),
           lower(trim(customer_review_sentiment, ' ')) AS true_label
    FROM labelled_transactions
    WHERE trim(customer_review, ' ') <> ''
      AND true_label IN ('positive', 'negative', 'neutral', 'mixed')
)"""

# Parses each CSV data line into typed columns and sets reject_reason if the line is malformed.
_PARSED_LINES_TEMPLATE = r"""(
    WITH split AS (
        SELECT folder, file_name, line_no, list_transform(
            regexp_extract_all(',' || line_text, '(?s),("(?:[^"\\]|\\.)*(?:"|\\?$)|[^,]*)', 1),
            lambda field: nullif(CASE WHEN field LIKE '<quoted>' THEN regexp_replace(
                regexp_extract(field, '(?s)^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g'
            ) ELSE field END, '')
        ) AS f
        FROM landing_lines WHERE line_no <> 1 AND regexp_matches(line_text, '<visible>')
    )
    SELECT folder, file_name, line_no,
           f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_category,
           CASE WHEN regexp_full_match(f[4], '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d\d?)?')
                THEN try_cast(round(try_cast(f[4] AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2))
           END AS transaction_amount,
           CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d') THEN try_cast(f[5] AS DATE)
           END AS transaction_date,
           f[6] AS payment_method, f[7] AS customer_review,
           CASE WHEN regexp_full_match(f[8], '[-+]?\d+') THEN try_cast(f[8] AS INTEGER)
           END AS star_rating,
           CASE WHEN len(f) <> 8 THEN 'field_count'
                WHEN f[4] IS NOT NULL AND transaction_amount IS NULL THEN 'transaction_amount'
                WHEN f[5] IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date'
                WHEN f[8] IS NOT NULL AND star_rating IS NULL THEN 'star_rating'
           END AS reject_reason
    FROM split
)"""
DEFAULT_PARSED_LINES = _PARSED_LINES_TEMPLATE.replace(
    "<visible>", r"[^\x00- ]"
).replace("<quoted>", '"_%')
LITERAL_PARSED_LINES = _PARSED_LINES_TEMPLATE.replace("<visible>", "[^ ]").replace(
    "<quoted>", '"%'
)


def select_well_formed_lines(
    partition_by: str, lines: str = DEFAULT_PARSED_LINES
) -> str:
    """Build a subquery for the parsed lines of each folder or file with no malformed lines."""
    return f"""(
        SELECT * FROM {lines} QUALIFY count(reject_reason) OVER (PARTITION BY {partition_by}) = 0
    )"""


def failure_reason_expr(rules: dict[str, str]) -> str:
    """Build an expression that concatenates the names of failed rules, or is null if all pass."""
    case_exprs = ", ".join(
        f"CASE WHEN {fail_condition} THEN '{name}' END"
        for name, fail_condition in rules.items()
    )
    return f"nullif(concat_ws('; ', {case_exprs}), '')"


def with_word_list_labels(source: str) -> str:
    """Build a subquery that adds the word-list sentiment score and label to ``source``."""
    return f"""(
        WITH given AS (SELECT * FROM {source}),
        texts AS (
            SELECT DISTINCT customer_review FROM given WHERE trim(customer_review, ' ') <> ''
        ),
        lists AS (SELECT customer_review, {REVIEW_TOKENS} AS words FROM texts),
        occurrences AS (
            SELECT customer_review, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM lists
        ),
        points AS (
            SELECT customer_review,
                   CASE kind WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END
                   * CASE WHEN 'negator' IN (lag(kind) OVER w, lag(kind, 2) OVER w)
                          THEN -1 ELSE 1 END AS points
            FROM occurrences LEFT JOIN sentiment_words USING (word)
            WINDOW w AS (PARTITION BY customer_review ORDER BY place)
        ),
        scores AS (
            SELECT customer_review, coalesce(sum(points), 0)::INTEGER AS sentiment_score
            FROM texts LEFT JOIN points USING (customer_review) GROUP BY 1
        )
        SELECT given.*, sentiment_score,
               CASE WHEN sentiment_score > 0 THEN 'positive'
                    WHEN sentiment_score < 0 THEN 'negative'
                    WHEN sentiment_score = 0 THEN 'neutral' END AS customer_review_sentiment
        FROM given LEFT JOIN scores USING (customer_review)
    )"""


def daily_revenue(source: str) -> str:
    return f"""
        SELECT transaction_date, sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue,
               count(*) AS transaction_count
        FROM {source} GROUP BY 1
    """


def reason_counts(source: str) -> str:
    return f"""
        SELECT {failure_reason_expr(ALL_RULES)} AS dq_failure_reason, count(*) AS quarantined_record_count
        FROM {source} WHERE dq_failure_reason IS NOT NULL GROUP BY 1
    """


def rule_metrics(source: str, rules: dict[str, str]) -> str:
    """Build a query that counts failures per rule and duplicates (total minus distinct rows)."""
    rule_counts_sql = "".join(
        f"UNION ALL SELECT '{name}', count(*) FROM checked WHERE {fail_condition} "
        for name, fail_condition in rules.items()
    )
    return f"""
        WITH checked AS (SELECT * FROM {source})
        SELECT 'duplicate_rows_removed' AS rule_name,
               (SELECT count(*) FROM checked) - count(*) AS failed_record_count
        FROM (SELECT DISTINCT * FROM checked) {rule_counts_sql}
    """


def union_valid_and_invalid(
    source: str, columns: str, rules: dict[str, str], clean_name: str = "clean"
) -> str:
    """Build a union of deduplicated valid rows and all invalid rows, tagged by ``layer``."""
    return f"""
        WITH judged AS (SELECT {columns}, {failure_reason_expr(rules)} AS dq_failure_reason FROM {source})
        SELECT DISTINCT '{clean_name}' AS layer, * FROM judged WHERE dq_failure_reason IS NULL
        UNION ALL SELECT 'quarantine', * FROM judged WHERE dq_failure_reason IS NOT NULL
    """
