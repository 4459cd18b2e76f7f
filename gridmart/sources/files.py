"""Headered CSV input and output.

CSV is read as text and cast by header name, so a reordered or extended file
yields the same columns, and a value that does not parse becomes NULL instead
of failing the whole file. The files of a folder may differ in their headers.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Words that mean "missing" in raw CSV feeds. Only raw input is read this way;
# the label 'None' of an export is real data and is never nulled there.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
               "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV: a file, folder or glob.

    Columns bind by name in each file. Files of one header are read together,
    and the result has the columns that all files have. With a schema, known
    columns are cast with try_cast (bad values become NULL) and unknown ones
    stay text. Quoted fields use doubled quotes; a header takes one line.
    multi_line allows line breaks inside quotes but stops Spark from splitting
    a file across tasks, so it is opt-in.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in csv_headers(spark, path).items():
        by_header.setdefault(header, []).append(file)
    parts = []
    for header, files in by_header.items():
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
        if schema is None:
            parts.append(reader.option("inferSchema", True).csv(files))
        else:
            parts.append(reader.schema(StructType([StructField(c, StringType()) for c in header])).csv(files))
    if not parts:
        return spark.createDataFrame([], schema or StructType())
    common = [c for c in parts[0].columns if all(c in p.columns for p in parts)]
    df = reduce(DataFrame.unionByName, [p.select(*(f"`{c}`" for c in common)) for p in parts])
    if schema is None:
        return df
    types = {f.name: f.dataType for f in schema}
    cols = []
    for c in df.columns:
        text = F.when(~F.col(f"`{c}`").isin(list(null_tokens)), F.col(f"`{c}`"))
        cols.append((text.try_cast(types[c]) if c in types else text).alias(c))
    return df.select(*cols)


def csv_headers(spark: SparkSession, path: str, parallel: int = 32) -> dict[str, tuple[str, ...]]:
    """The column names of each CSV file at path. Only first lines are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(file: str) -> tuple[str, ...]:
        where = jvm.org.apache.hadoop.fs.Path(file)
        stream = where.getFileSystem(conf).open(where)
        codec = codecs.getCodec(where)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return tuple(next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), ()))
        finally:
            lines.close()

    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return {file: names for file, names in zip(files, pool.map(header, files)) if names}


def write_csv(df: DataFrame, path: str, single_file: bool = False, add: bool = False) -> None:
    """Replace a folder of headered CSV with df's rows, or add them to it.

    Text is written untrimmed, NULL as an empty field, booleans as true/false,
    dates as yyyy-MM-dd and decimals in plain notation. single_file gathers
    the rows into one part file, which is only sensible for small marts.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("append" if add else "overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
