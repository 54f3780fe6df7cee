"""Reading XLSX workbooks built by the test: every sheet, strict typing, header rules."""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from xml.sax.saxutils import escape

from basketflow.sources import workbook, workbook_format

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
</Types>"""
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, sheets: dict[str, list[list]], date1904: bool = False, references: bool = True) -> None:
    """A minimal workbook: strings shared or inline, numbers, and dates with a date style."""
    shared: list[str] = []
    sheet_parts = []
    for rows in sheets.values():
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, dt.datetime):
                    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
                    serial = (v - base).total_seconds() / 86400
                    cells.append(f'<c r="{ref}" s="1"><v>{serial!r}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif c % 2:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                else:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        if not references:
            xml_rows = [re.sub(r' r="[A-Z]*[0-9]+"', "", row) for row in xml_rows]
        sheet_parts.append(f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        wb_sheets = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets)
        )
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{wb_sheets}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, part in enumerate(sheet_parts):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
        sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )


def test_two_sheets_union_by_name(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    # Made-up sales rows; the second sheet has shuffled headers and no description.
    write_xlsx(
        folder / "sales_2025_12_store001.xlsx",
        {
            "Orders": [
                ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", " Customer ID ", "Country"],
                [10900001, "85123A", "WHITE HANGING HEART", 6, dt.datetime(2025, 12, 1, 8, 26), 2.55, 17850, "United Kingdom"],
                ["C10900002", "22423", "REGENCY CAKESTAND", -1, dt.datetime(2025, 12, 1, 9, 0, 30), 12.75, 13047.0, "France"],
            ],
            "Orders (2)": [
                ["Country", "Price", "InvoiceDate ", "Invoice", "Quantity", "StockCode", "Customer ID", "Notes"],
                ["Spain", "£2.50", "2025-12-02 10:00:00", "10900003", "six", "10002", None, "late"],
            ],
        },
    )
    write_xlsx(folder / "bad.xlsx", {"Orders": [["Invoice", "customer id", "Customer ID"], [1, 2, 3]]}, date1904=True)
    rows = workbook.read_workbooks(spark, str(folder)).orderBy("sheet", "row_num").collect()
    assert [(r["sheet"], r["row_num"]) for r in rows] == [("Orders", 1), ("Orders", 2), ("Orders (2)", 1)]
    a, b, c = rows
    assert a["invoice"] == "10900001" and a["stockcode"] == "85123A" and a["quantity"] == 6
    assert a["invoicedate"] == dt.datetime(2025, 12, 1, 8, 26) and a["price"] == 2.55
    assert a["customer_id"] == 17850.0 and a["country"] == "United Kingdom"
    assert b["invoice"] == "C10900002" and b["quantity"] == -1 and b["invoicedate"] == dt.datetime(2025, 12, 1, 9, 0, 30)
    assert c["description"] is None and c["price"] is None and c["quantity"] is None
    assert c["invoicedate"] == dt.datetime(2025, 12, 2, 10, 0) and c["customer_id"] is None
    assert {r["source_file"] for r in rows} == {"sales_2025_12_store001.xlsx"}


def test_date_systems():
    assert workbook._serial_to_text(45627.5, False) == "2024-12-01 12:00:00"
    assert workbook._serial_to_text(0.0, True) == "1904-01-01 00:00:00"
    assert workbook._column_index("AB12") == 27


def test_rows_without_references_same_names_and_damaged_files(spark, tmp_path):
    for folder, invoice in (("tills", 1), ("web", 2)):
        (tmp_path / folder).mkdir()
        write_xlsx(tmp_path / folder / "a.xlsx", {"Orders": [["Invoice", "Quantity"], [invoice, 5], [invoice, 6]]}, references=False)
    whole = (tmp_path / "web" / "a.xlsx").read_bytes()
    (tmp_path / "cut.xlsx").write_bytes(whole[: len(whole) // 2])
    contents = workbook.workbook_contents(workbook.workbook_files(spark, str(tmp_path)))
    rows = workbook.typed_workbook_rows(contents).collect()
    assert sorted((r["source_file"], r["row_num"], r["invoice"], r["quantity"]) for r in rows) == [
        ("a.xlsx", 1, "1", 5), ("a.xlsx", 1, "2", 5), ("a.xlsx", 2, "1", 6), ("a.xlsx", 2, "2", 6)
    ]
    assert [r["path"].rsplit("/", 1)[1] for r in workbook.unreadable_files(contents).collect()] == ["cut.xlsx"]


def _edit(path, part: str, old: str, new: str) -> None:
    """Replace text inside one part of a workbook."""
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n) for n in z.namelist()}
    assert old.encode() in parts[part]
    parts[part] = parts[part].replace(old.encode(), new.encode())
    with zipfile.ZipFile(path, "w") as z:
        for name, content in parts.items():
            z.writestr(name, content)


def _rows(spark, folder):
    return [r.asDict() for r in workbook.read_workbooks(spark, str(folder)).orderBy("row_num").collect()]


def test_values_do_not_depend_on_how_they_are_stored(spark, tmp_path):
    headers = ["Description", "Quantity", "InvoiceDate", "Price"]
    odd = [["hint", 1, 100, 0.00001], ["two", 2, 101, 2e20], ["three", 3, dt.datetime(2025, 1, 2), 1.5]]
    write_xlsx(tmp_path / "a.xlsx", {"S": [headers, *odd]})
    _edit(tmp_path / "a.xlsx", "xl/sharedStrings.xml", "<t>hint</t>", "<r><t>Tea </t></r><r><t>set_x000A_</t></r><rPh><t>TI</t></rPh>")
    sheet = "xl/worksheets/sheet1.xml"
    _edit(tmp_path / "a.xlsx", sheet, '<c r="C2"><v>100</v>', '<c r="C2" t="d"><v>2025-12-01T08:26:00.4</v>')
    _edit(tmp_path / "a.xlsx", sheet, '<c r="C3"><v>101</v>', '<c r="C3" s="1"><v>9e12</v>')  # no such date
    a, b, c = _rows(spark, tmp_path)
    assert a["description"] == "Tea set\n" and a["price"] == 0.00001
    assert a["invoicedate"] == dt.datetime(2025, 12, 1, 8, 26)
    assert b["invoicedate"] is None and b["quantity"] == 2 and b["price"] == 2e20
    assert c["invoicedate"] == dt.datetime(2025, 1, 2)


def test_a_damaged_later_sheet_takes_back_the_whole_file(spark, tmp_path):
    for name in ("good", "bad"):
        write_xlsx(tmp_path / f"{name}.xlsx", {"A": [["Invoice"], [1], [2]], "B": [["Invoice"], ["text"]]})
    _edit(tmp_path / "bad.xlsx", "xl/worksheets/sheet2.xml", '<c r="A2" t="s"><v>2</v>', '<c r="A2" t="s"><v>77</v>')
    contents = workbook.workbook_contents(workbook.workbook_files(spark, str(tmp_path)))
    rows = workbook.typed_workbook_rows(contents).collect()
    assert sorted((r["source_file"], r["invoice"]) for r in rows) == [("good.xlsx", i) for i in ("1", "2", "text")]
    assert [r["path"].rsplit("/", 1)[1] for r in workbook.unreadable_files(contents).collect()] == ["bad.xlsx"]


def test_format_reads_one_sheet_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbook, "BATCH_ROWS", 2)
    (tmp_path / "sub").mkdir()
    write_xlsx(tmp_path / "a.xlsx", {"A": [["Invoice"], *[[i] for i in range(7)]], "B": [["Invoice"], [9]], "Empty": []})
    write_xlsx(tmp_path / "sub" / "b.xlsx", {"A": [["Quantity", "Invoice"], [3, "x"]]})
    (tmp_path / "cut.xlsx").write_bytes((tmp_path / "a.xlsx").read_bytes()[:300])
    workbook_format.register(spark)
    read = spark.read.format("workbook").load(str(tmp_path))
    assert read.rdd.getNumPartitions() == 5
    contents = workbook.without_damaged_files(read)
    want = workbook.workbook_contents(workbook.workbook_files(spark, str(tmp_path)))

    def plain(df):
        return sorted((r["path"].rsplit("/", 1)[1], str(r["sheet"]), r["row_num"], r["cells"]) for r in df.collect())

    assert plain(contents) == plain(want)
    assert workbook.typed_workbook_rows(contents).count() == 9
