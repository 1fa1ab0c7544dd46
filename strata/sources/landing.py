"""Land table rows as the files an upstream producer would have delivered.

The raw tables hold what arrived in landing folders: one row per record,
with the file it came in. Ingestion jobs read *files*, so these helpers write
each group of rows back out as one file with its original name. Original
modification times go to a small table beside the folder.

The work is a Spark job: rows are hash-partitioned by file name, sorted
within each partition, and each task streams its files to storage through
``mapInPandas``; the job returns one report row per written file. A delivery of
very many rows goes to several tasks: each writes a part of it, a file of the
same name in a numbered subfolder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "file_name STRING, n_lines BIGINT, size_bytes BIGINT"
# Rows that one task writes into one file, about; larger deliveries are split.
FILE_ROWS = 1_000_000

# Timestamps inside landed JSON keep microseconds and the UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false",
                      "timestampFormat": JSON_TIMESTAMP_FORMAT}
# CSV text keeps surrounding white space; quotes are doubled (RFC 4180).
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false",
               "quote": '"', "escape": '"'}


def _file_writer(folder: str, header: str | None):
    def write(batches):
        # Self-contained so it ships to Python workers by value. Each file
        # is written under a hidden temporary name and renamed into place,
        # so a retried or speculative task never leaves a torn file.
        import uuid
        from itertools import batched, chain, groupby

        import pandas as pd
        from pyarrow import fs
        store, base = fs.FileSystem.from_uri(folder)
        rows = chain.from_iterable(zip(b["_name"], b["_dir"], b["_body"])
                                   for b in batches)
        made = set()

        def files():
            for (name, part), mine in groupby(rows, lambda r: r[:2]):
                to = f"{base}/{part}" if part else base
                if to not in made:
                    store.create_dir(to, recursive=True)
                    made.add(to)
                hidden = f"{to}/.{name}.{uuid.uuid4().hex}"
                lines = 0
                with store.open_output_stream(hidden) as out:
                    if header is not None:
                        out.write(f"{header}\n".encode())
                    for _, _, body in mine:
                        if header is not None:
                            body += "\n"
                        elif lines:
                            body = "\n" + body
                        out.write(body.encode())
                        lines += 1
                    size = out.tell()
                store.move(hidden, f"{to}/{name}")
                yield name, lines, size

        for some in batched(files(), 1000):
            yield pd.DataFrame(some, columns=["file_name", "n_lines",
                                              "size_bytes"])

    return write


def land(df: DataFrame, folder: str, name: Column, body: Column,
         order: list[Column] | None = None, header: str | None = None,
         n_rows: Column | None = None, folders: int = 0) -> DataFrame:
    """Write ``body`` texts into files named ``name`` under ``folder``.

    ``folder`` is a path or a URI of any store that Arrow can write
    (``file:``, ``hdfs://``, ``s3://``, ``gs://``, ``abfss://``). Rows of one
    file are written in ``order``, joined by line breaks (JSON lines) or, with
    ``header``, each followed by a line break under that header line (CSV).
    ``n_rows`` tells how many rows the file of a row has; files of more than
    ``FILE_ROWS`` are written in parts. ``folders`` spreads the files over that
    many subfolders, each filled by one task: tasks that add files to the same
    folder wait for each other. Returns the written files; the caller must
    consume it (``count`` or ``collect``) to run the job.
    """
    own = ("_name", "_dir", "_body")
    part = F.lit(0) if n_rows is None else F.pmod(
        F.xxhash64(body), F.ceil(n_rows / F.lit(FILE_ROWS)))
    group = F.pmod(F.xxhash64(name), F.lit(folders)) if folders else F.lit(None)
    rows = df.select(
        name.alias("_name"), F.concat_ws(
            "/", F.concat(F.lit("group-"), group),
            F.when(part > 0, F.concat(F.lit("part-"), part))).alias("_dir"),
        body.alias("_body"), *(order or []),
        *([(group + part).cast("int").alias("_task")] if folders else []))
    order_cols = [c for c in rows.columns if c not in (*own, "_task")]
    # The number is given, as the work lies in the files, not in their bytes, by
    # which Spark would merge small partitions.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionById(folders, "_task") if folders \
        else rows.repartition(tasks, "_name", "_dir")
    rows = rows.sortWithinPartitions("_name", "_dir", *order_cols).select(*own)
    return rows.mapInPandas(_file_writer(folder, header), REPORT_SCHEMA)


def land_json_lines(df: DataFrame, folder: str, name_col: str,
                    order: list[str], exclude: list[str] = (),
                    n_rows: Column | None = None, folders: int = 0
                    ) -> DataFrame:
    """One JSON-lines file per ``name_col`` value, one record per row."""
    fields = [c for c in df.columns if c != name_col and c not in exclude]
    body = F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS)
    return land(df, folder, F.col(name_col), body,
                [F.col(c) for c in order], n_rows=n_rows, folders=folders)


def land_csv(df: DataFrame, folder: str, name_col: str, order: list[str],
             exclude: list[str] = (), n_rows: Column | None = None) -> DataFrame:
    """One CSV file with a header line per ``name_col`` value."""
    fields = [c for c in df.columns if c != name_col and c not in exclude]
    body = F.to_csv(F.struct(*fields), CSV_OPTIONS)
    return land(df, folder, F.col(name_col), body,
                [F.col(c) for c in order], header=",".join(fields),
                n_rows=n_rows)


def land_documents(df: DataFrame, folder: str, name_col: str,
                   content_col: str, time_col: str) -> DataFrame:
    """One file per row whose bytes are exactly ``content_col`` in UTF-8.

    The files' times are kept in a table beside ``folder``.
    """
    df.select(F.col(name_col).alias("file_name"),
              F.col(time_col).alias("modified_at")).write.mode("append") \
        .parquet(f"{folder.rstrip('/')}_times")
    return land(df, folder, F.col(name_col), F.col(content_col))


def subfolders(folder: str) -> list[str]:
    """The folders right under ``folder``, and itself if it has files."""
    from pyarrow import fs
    store, base = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(base))
    return [*([folder] if any(f.is_file for f in found) else []), *sorted(
        f"{folder}/{f.base_name}" for f in found if not f.is_file)]


def deliver(source: str, parts: list[str], folder: str, name: str) -> None:
    """Move file ``name``, with all its parts, from ``source`` to ``folder``.

    ``parts`` are the folders that ``subfolders`` gives for ``source``.
    """
    from pyarrow import fs
    store, base = fs.FileSystem.from_uri(folder)
    for part in parts:
        path = fs.FileSystem.from_uri(part)[1]
        if store.get_file_info(f"{path}/{name}").is_file:
            to = f"{base}{part.removeprefix(source)}"
            store.create_dir(to, recursive=True)
            store.move(f"{path}/{name}", f"{to}/{name}")
