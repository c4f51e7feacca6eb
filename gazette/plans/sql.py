"""Pieces shared by the expected-result SQL of the jobs (DuckDB dialect).

The expected-result SQL states what a job returns over the same tables, registered
as views under their table names; the tests run it with DuckDB and compare.
"""

# UTC publication time from ISO 8601 text with a numeric offset.
PUB_TS = "timezone('UTC', try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z'))"
PUB_MONTH = f"CAST(date_trunc('month', {PUB_TS}) AS DATE)"

# The headline tokenizer: lower-case, keep a-z and white space, split on
# white-space runs, drop short words and stop words.
WHITE_SPACE = r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def tokens_sql(text: str) -> str:
    from gazette.functions.text import MIN_WORD_LENGTH, STOPWORDS

    stop = ", ".join(f"'{w}'" for w in STOPWORDS)
    words = f"regexp_split_to_array(regexp_replace(lower({text}), '[^a-z{WHITE_SPACE}]', '', 'g'), '[{WHITE_SPACE}]+')"
    return f"list_filter({words}, lambda w: length(w) >= {MIN_WORD_LENGTH} AND NOT list_contains([{stop}], w))"
