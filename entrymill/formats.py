"""File format options shared by readers and writers."""

from entrymill.functions.json_text import TIME_FORMATS

# Final Parquet files are tuned for size; page batches are temporary and tuned for speed.
FINAL_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    "parquet.enable.dictionary": "true",
}
BATCH_PARQUET_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "true"}

# RFC 4180 quoting without whitespace trimming. Null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIME_FORMATS,
}

# JSON array files put each bracket on its own line and one indented element per line, so they
# can be written and read line by line, in parallel.
JSON_INDENT = " "
JSON_ARRAY_PREFIX = f"[\n{JSON_INDENT}"
JSON_SEPARATOR = f",\n{JSON_INDENT}"
JSON_ARRAY_SUFFIX = "\n]"
EMPTY_JSON_ARRAY = "[]"
