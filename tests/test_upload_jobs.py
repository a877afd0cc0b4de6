"""Upload jobs: typing rules against reference SQL, messy cells, merge idempotency, workbooks."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from xml.sax.saxutils import escape

import pytest


def _messy_lines(spark):
    # Invented upload lines for the test, with the spreadsheet quirks the typing must handle.
    data = [
        ("12.0", "007", 'Peña, "La" Ñusta', "TV ", "29.9", "3.0", "2025-01-02", "9999-12-31", "pendiente"),
        ("NA", "null", "", "N/A", "gratis", "dos", "2025-02-30", "31/02/2024", None),
        (" 42 ", "CL01", "ANA ", "Fibra", "-", "-", "03/04/2025", "2025-05-06 07:08:09", "2025-13-01"),
    ]
    cols = [" Cliente_ID ", "CODIGO_CLIENTE", "Nombre", "producto", "precio_unitario", "dispositivos",
            "fecha_inicio", "FECHA_FIN", "ultima_fecha_pago"]
    return spark.createDataFrame(data, cols)


def _write_xlsx(path, rows, date_rows=(), epoch_1904=False):
    """A minimal one-sheet workbook (plus an ignored second sheet), written by hand for the test."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s
    shared, index = [], {}
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, float) and (r, c) in date_rows:
                cells.append(f'<c r="{ref}" s="1"><v>{v}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif c == 2:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            else:
                if v not in index:
                    index[v] = len(shared)
                    shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        pr = '<workbookPr date1904="1"/>' if epoch_1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}>{pr}<sheets><sheet name="Datos" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="Otra" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   f'<is><t>ignored</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>{"".join(f"<si><t>{escape(s)}</t></si>" for s in shared)}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/>'
                   f'</cellXfs></styleSheet>')


def test_csv_upload_reads_quotes_tokens_and_codes(spark, tmp_path):
    from churnlens.sources.csv import read_contract_csv
    folder = tmp_path / "csv"
    folder.mkdir()
    # Invented rows for the test: quoted names with commas, doubled quotes and accents; null tokens.
    (folder / "carga_1.csv").write_text(
        " Cliente_ID ,codigo_cliente,NOMBRE,producto,precio_unitario,dispositivos,fecha_inicio,FECHA_FIN\n"
        '7,007,"Peña, ""La"" Ñusta",TV,29.9,3.0,2025-01-02,9999-12-31\n'
        "NA,null,,N/A,gratis,dos,pendiente,03/04/2025\n",
        encoding="utf-8",
    )
    rows = read_contract_csv(spark, str(folder)).orderBy("customer_id").collect()
    by_code = {r.customer_code: r for r in rows}
    a = by_code["007"]
    assert (a.customer_id, a.customer_name, a.unit_price, a.devices) == (7, 'Peña, "La" Ñusta', 29.9, 3)
    assert a.end_ts == dt.datetime(9999, 12, 31)
    b = by_code[None]
    assert (b.customer_id, b.customer_name, b.product, b.unit_price, b.devices, b.start_ts) == (
        None, None, None, None, None, None)
    assert b.end_ts == dt.datetime(2025, 4, 3)
