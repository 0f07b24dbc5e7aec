"""Export tables as XLSX workbooks, one per group, such as a month or a dealer.

A group that exceeds the sheet row limit is paginated across several workbooks. This also bounds
the work per task, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    get,
    inline_outer,
    least,
    length,
    lit,
    ltrim,
    map_from_entries,
    md5,
    monotonically_increasing_id,
    raise_error,
    sequence,
    struct,
    substring,
    upper,
    when,
)
from pyspark.sql.types import StructField

from motorledger.functions.text import normalize_name, zero_pad
from motorledger.operators.grouping import count_by
from motorledger.operators.joins import lookup
from motorledger.operators.ordering import paginate, report_order
from motorledger.operators.scratch import materialize, scratch_scope
from motorledger.operators.stacking import union_tables
from motorledger.session import run_concurrently, limit_codegen_method_size
from motorledger.sinks.folder import HadoopFolder, task_filesystem
from motorledger.sinks.store import Release, Store
from motorledger.sinks.xlsx import (
    parse_cell_value,
    encode_partition,
    row_xml,
    write_partition,
)
from motorledger.sources.files import repartition_files, with_loader
from motorledger.sources.xlsx import MAX_COLUMNS, MAX_ROWS, decode_sheets

MAX_DATA_ROWS = MAX_ROWS - 1
_ROWS_PER_TASK = MAX_ROWS // 4
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_IDS_PER_TASK = 2**33
_MANIFEST_SCHEMA = "file_name string, group string, bytes long"


@dataclass(frozen=True)
class Sheet:
    """Specification of a worksheet that appears in every workbook of a series.

    Attributes:
        name: Worksheet name.
        rows: Data for all groups. It is scanned more than once, so materialize it if expensive.
        group: Grouping expression that assigns rows to workbooks; nulls form their own group.
        order: Sort columns, with nulls last.
        titles: Header overrides, keyed by column name.
        hidden: Columns used only for grouping or sorting and excluded from the output.
        book: Series name, used as the file name prefix when a delivery has several series.
    """

    name: str
    rows: DataFrame
    group: Column
    order: Sequence[str]
    titles: Mapping[str, str] = field(default_factory=dict)
    hidden: Sequence[str] = ()
    book: str | None = None

    @property
    def fields(self) -> list[StructField]:
        """The schema fields of the output columns."""
        return [column for column in self.rows.schema if column.name not in self.hidden]

    @property
    def header(self) -> list[str]:
        """The values of the header row."""
        return [self.titles.get(column.name, column.name) for column in self.fields]

    def value(self, column: str) -> Column:
        """Extract a typed column from ``read_workbooks`` output; null for other sheets' rows."""
        cell_text = get("cells", self.fields.index(self.rows.schema[column]))
        typed_value = parse_cell_value(cell_text, self.rows.schema[column].dataType)
        return when(col("sheet_name") == self.name, typed_value).alias(column)

    def spread(self, column: str) -> Sheet:
        """Return a copy with a column of name-value pairs pivoted into trailing columns."""
        max_keys = MAX_COLUMNS - len(self.fields) + 1
        keys = self.rows.select(explode(f"{column}.name")).distinct().take(max_keys + 1)
        if len(keys) > max_keys:
            raise ValueError(
                f"{self.name} would have more columns than a sheet can hold"
            )
        pivot_cols = {f"_{column}_{n}": key for n, (key,) in enumerate(sorted(keys))}
        value_map = map_from_entries(column)
        pivoted_df = self.rows.withColumns(
            {name: value_map[key] for name, key in pivot_cols.items()}
        )
        return replace(
            self, rows=pivoted_df.drop(column), titles={**self.titles, **pivot_cols}
        )


def month_stem(month: Column) -> Column:
    """Build a file name stem from a month, such as ``2022-03``."""
    return coalesce(substring(month, 1, 7), lit("undated"))


def name_stem(name: Column) -> Column:
    """Build a file name stem from free text: a sanitized prefix plus a hash to avoid collisions."""
    stem = concat(substring(normalize_name(upper(name)), 1, 40), lit("-"), md5(name))
    return coalesce(ltrim(stem, lit("-")), lit("unnamed"))


@scratch_scope()
def write_workbooks(
    release: Release,
    name: str,
    sheets: Sequence[Sheet],
    stem: Callable[[Column], Column] = month_stem,
    max_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write workbooks for delivery at ``current/<name>``, then save and return their manifest.

    Args:
        release: The release to write the workbooks to.
        name: Delivery name. The manifest is saved as the table ``<name>_manifest``.
        sheets: Worksheets, in order. Each workbook contains every sheet in its series, with only
            a header row if there is no data.
        stem: Maps a group to its file name stem. Stems must be unique across groups.
        max_rows: Maximum number of data rows per sheet.
    """
    root = release.folder
    target = release.deliver_files(name).removeprefix(f"{root.path}/")
    temp_dir = root.new_name(f"{name}/")
    write_fn = _write_with_arrow if root.is_direct else _write_with_spark

    def write_series(book: str | None) -> DataFrame:
        book_sheets = [sheet for sheet in sheets if sheet.book == book]
        headers = {sheet.name: sheet.header for sheet in book_sheets}
        return write_fn(
            render_rows(book_sheets, stem, max_rows), headers, root, target, temp_dir
        )

    jobs = [
        partial(write_series, book)
        for book in dict.fromkeys(sheet.book for sheet in sheets)
    ]
    group = col("group").cast(sheets[0].rows.select(sheets[0].group).schema[0].dataType)
    try:
        manifest = union_tables(*run_concurrently(release.spark, jobs)).withColumn(
            "group", group
        )
        with limit_codegen_method_size(manifest.sparkSession):
            return release.replace(f"{name}_manifest", manifest)
    finally:
        root.discard(temp_dir)


def render_rows(
    sheets: Sequence[Sheet], stem: Callable[[Column], Column], max_rows: int
) -> DataFrame:
    """Render a series' rows as XML, sorted within partitions by workbook, sheet and position.

    Group sizes are computed first so each row can be shuffled directly to its workbook's
    partition. The XML is several times larger than the values, so it is built after the shuffle.
    """
    spark = sheets[0].rows.sparkSession
    layout = materialize(_plan_layout(sheets, stem, max_rows))
    sheet_stats = (
        layout.groupBy("sheet_no").agg(F.max("_page"), F.max("task")).collect()
    )
    page_counts = {sheet_no: max_page + 1 for sheet_no, max_page, _ in sheet_stats}
    jobs = [
        partial(_assign_rows_to_tabs, sheet, n, layout, page_counts.get(n, 1), max_rows)
        for n, sheet in enumerate(sheets, 1)
    ]
    assigned_dfs, sort_keys = zip(*run_concurrently(spark, jobs))
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), assigned_dfs)
    df = df.repartitionById(
        max((task for *_, task in sheet_stats), default=0) + 1, "task"
    )
    sorted_df = df.sortWithinPartitions("place", *report_order(*chain(*sort_keys)))
    xml_cols = [
        when(
            col("sheet_no") == n,
            row_xml(col(f"values_{n}"), sheet.fields, col("row_no")),
        )
        for n, sheet in enumerate(sheets, 1)
    ]
    row_no = monotonically_increasing_id() % _IDS_PER_TASK - col("start") + 2
    numbered_df = sorted_df.withColumn("row_no", row_no.cast("string"))
    return numbered_df.select(
        "file_name", "group", "sheet_no", coalesce(*xml_cols).alias("xml")
    )


def read_workbooks(store: Store, name: str, sheets: Sequence[Sheet]) -> DataFrame:
    """Read delivered workbooks back. An empty sheet produces one row with null ``cells``.

    Returns one row per data row, with the columns ``group``, ``file_name``, ``sheet_name``,
    ``sheet_no``, ``sheet_row`` and ``cells``. Use ``Sheet.value`` to extract typed columns.
    """
    (folder,) = store.paths(name)
    tab = explode(lit([sheet.name for sheet in sheets])).alias("tab")
    tabs_df = repartition_files(
        store.read(f"{name}_manifest").select("*", tab), "file_name", "tab"
    )
    files_df, loader = with_loader(tabs_df.withColumn("path", col("file_name")), folder)
    blocks_df = decode_sheets(files_df, col("tab"), verbatim=True, load=loader)
    return blocks_df.select(
        "group", "file_name", "sheet_name", "sheet_no", inline_outer("rows")
    )


def _write_with_arrow(
    rows: DataFrame,
    headers: Mapping[str, Sequence[str]],
    root: HadoopFolder,
    target: str,
    drafts: str,
) -> DataFrame:
    filesystem, base = task_filesystem(root.path)
    kwargs = {
        "filesystem": filesystem,
        "folder": f"{base}/{target}",
        "drafts": f"{base}/{drafts}",
    }
    return rows.mapInArrow(
        partial(write_partition, headers=headers, **kwargs), _MANIFEST_SCHEMA
    )


def _write_with_spark(
    rows: DataFrame,
    headers: Mapping[str, Sequence[str]],
    root: HadoopFolder,
    target: str,
    drafts: str,
) -> DataFrame:
    """Write each workbook as a single line with Spark's text writer, then rename the part file.

    The writer always appends a line separator, so the ZIP file's trailing NUL byte is used as one.
    """
    encode = partial(encode_partition, headers=headers)
    workbooks_df = materialize(
        rows.mapInArrow(encode, f"{_MANIFEST_SCHEMA}, content binary")
    )
    line = substring("content", 1, length("content") - 1).cast("string")
    temp_dir = root.new_name(f"{drafts}/")
    writer = workbooks_df.select("file_name", line).write.partitionBy("file_name")
    writer.text(f"{root.path}/{temp_dir}", compression="none", lineSep="\0")
    for part_dir in (
        name for name in root.names(temp_dir) if name.startswith("file_name=")
    ):
        (part_file,) = root.names(f"{temp_dir}/{part_dir}")
        root.move(
            f"{temp_dir}/{part_dir}/{part_file}",
            f"{target}/{unquote(part_dir.partition('=')[2])}",
        )
    root.discard(temp_dir)
    return workbooks_df.drop("content")


def _plan_layout(
    sheets: Sequence[Sheet], stem: Callable[[Column], Column], max_rows: int
) -> DataFrame:
    """Assign each non-empty worksheet a partition (``task``) and a row offset in it (``start``).

    The largest workbooks come first and get their own partition. Small ones are packed together.
    """
    group_counts = [
        count_by(
            sheet.rows,
            sheet.group.alias("_group"),
            lit(n).alias("sheet_no"),
            name="rows",
        )
        for n, sheet in enumerate(sheets, 1)
    ]
    page = explode(sequence(lit(0), expr(f"int((rows - 1) div {max_rows})")))
    base_name = concat_ws(
        "_", lit(sheets[0].book), stem(col("_group")), zero_pad(col("_page") + 1, 6)
    )
    cores = sheets[0].rows.sparkSession.sparkContext.defaultParallelism
    size_window = Window.orderBy(desc("weight"), "file_name")
    task_size = least(
        F.sum("rows").over(Window.partitionBy()) / (2 * cores), lit(_ROWS_PER_TASK)
    )
    task_window = Window.partitionBy("task").orderBy("file_name", "sheet_no")
    return (
        union_tables(*group_counts)
        .withColumn("_page", page)
        .withColumn("rows", least(expr(f"rows - _page * {max_rows}L"), lit(max_rows)))
        .withColumn("file_name", concat(base_name, lit(".xlsx")))
        .withColumn("group", col("_group").cast("string"))
        .withColumn("weight", F.sum("rows").over(Window.partitionBy("file_name")))
        .withColumn(
            "task", floor((F.sum("rows").over(size_window) - col("weight")) / task_size)
        )
        .withColumn("task", dense_rank().over(Window.orderBy("task")) - 1)
        .withColumn("start", F.sum("rows").over(task_window) - col("rows"))
        .drop("rows", "weight")
    )


def _assign_rows_to_tabs(
    sheet: Sheet, sheet_no: int, layout: DataFrame, pages: int, max_rows: int
) -> tuple[DataFrame, list[str]]:
    """Return the rows joined to their worksheet, and the sort keys that break ties on ``place``."""
    df = sheet.rows.withColumn("_group", sheet.group)
    values_col = f"values_{sheet_no}"
    df = paginate(df, sheet.order, "_group", max_rows, pages)
    position = col("_tab.start")
    sort_keys = [f"{values_col}.{name}" for name in sheet.order]
    if "_line" in df.columns:
        position = position + col("_line")
        sort_keys = []
    tab = struct("file_name", "group", "sheet_no", "task", "start").alias("_tab")
    tabs_df = layout.where(col("sheet_no") == sheet_no).select("_group", "_page", tab)
    unmatched_error = raise_error(
        lit(f"the rows of {sheet.name} changed while they were written")
    )
    columns = dict.fromkeys([*(column.name for column in sheet.fields), *sheet.order])
    assigned_df = lookup(df, tabs_df, ["_group", "_page"], nulls_match=True).select(
        "_tab.*",
        coalesce(position, unmatched_error).alias("place"),
        struct(*columns).alias(values_col),
    )
    return assigned_df, sort_keys
