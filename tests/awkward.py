"""A small synthetic test catalogue in which almost every row is an edge case."""

import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from gearlake.sources.tables import SCHEMAS

SHEET_HEADER = [
    "Nome SKU",
    "Fabricante",
    "Código",
    "Composição",
    "Categoria",
    "Nome Atributo",
    "Valor Atributo",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def at(month, day, hour=0):
    return datetime(2024, month, day, hour, tzinfo=UTC)


def write_table(path, name, rows):
    """Write rows of the input table ``name`` as one Parquet file."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, rows_by_table):
    """Write all input tables; those missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def workbook_from_xml(sheet_data, shared_strings=""):
    """Build an XLSX file with ``sheet_data`` in its first sheet, stored second in the archive."""
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Produtos" sheetId="2" r:id="rId2"/>'
            '<sheet name="Notas" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/b.xml"/>'
            f'<Relationship Id="rId3" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
            "</Relationships>"
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/b.xml": (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(rows):
    """Build an XLSX file with ``rows`` starting at row 1, omitting cells that are None."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_num, row):
        cells = [
            render_cell(f"{chr(65 + col_idx)}{row_num}", value)
            for col_idx, value in enumerate(row)
        ]
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    return workbook_from_xml(
        "".join(render_row(row_num, row) for row_num, row in enumerate(rows, 1))
    )


def tables(seed=7):
    """Generate rows for every input table, using low-cardinality values to force collisions."""
    rng = random.Random(seed)
    choice = rng.choice
    codes = [
        None,
        "",
        "0",
        "c-1",
        "C1",
        "00C1",
        "7",
        *["HOT"] * 6,
        *[f"K{n}" for n in range(9)],
    ]
    seller_codes = [
        None,
        "",
        "7",
        "07",
        "s 7",
        "S7",
        "HOT",
        *[f"S{n}" for n in range(10, 22)],
    ]
    manufacturers = [None, "", "Alfa", "alfa", "Ômega"]
    models = [
        *[("A ", "B"), ("A", " B"), ("A", "B"), ("Á", "b"), ("Á", "B"), ("A", None)],
        *[
            (None, "B"),
            ("", ""),
            ("%", "-"),
            ("Z/..", "Gol"),
            ("～", "x"),
            ("\U0001f697", "x"),
        ],
    ]
    years = [None, 0, 12, 121, 1900, 2000, 2001, 2002, 2004, 2101, -1, 2**31 - 1]
    trims = ["", " ", "1.0", ".0", " 1.0", "GL"]
    trim_lists = [None, *trims, "|", "GL|GL", "1.0||GL|", " 1.0|.0"]
    attribute_names = [
        *[
            "Altura (cm)",
            "ALTURA(CM)",
            "Largura\xa0(cm)",
            "comprimento_cm",
            "Número de Espirais",
        ],
        *[
            "Peso Bruto (Kg)",
            "PESO BRUTO KG",
            "Peso Líquido (Kg)",
            "Peso Líquido (Kg)",
        ],
        *[
            None,
            "%",
            "Fabricante",
            "Código Alias",
            "dt_insert",
            "Rosca M12x1,5",
            "Nº",
            "Cor",
        ],
    ]
    attribute_values = [
        *[
            "1,5",
            "1.5",
            " 2,0 ",
            "2,00E+01",
            "0,25",
            "-0,25",
            "0,35",
            "1,15",
            "0",
            ",5",
            "900",
        ],
        *[
            None,
            "",
            " ",
            "1.234,56",
            "3 kg",
            "NaN",
            "Infinity",
            "1f",
            "1e99",
            "7\n",
            "a=b\nc",
        ],
    ]
    sku_names = [
        None,
        "",
        "%",
        "Mola Dianteira Gol 2001",
        "mola  dianteira GOL 2001",
        "Filtro de Ar",
    ]
    sku_names += ["Mola Dianteira Gol 2001 Alfa", "Môla Gol Dianteira 2002 Alfa"]
    categories = [None, "", "Molas", "MOLAS", "Filtros"]
    products = [
        (
            choice(sku_names),
            choice(manufacturers),
            choice(seller_codes),
            choice([None, "Par"]),
            choice(categories),
        )
        for _ in range(45)
    ]
    products += [
        ("Solto", "Alfa", seller_code, None, "Soltos")
        for seller_code in ("none", "void", "far0")
    ]

    def sample_fitment(trim_choices):
        return (
            choice(codes),
            choice(manufacturers),
            *choice(models),
            choice(years),
            choice(trim_choices),
        )

    def sample_load_time():
        return choice([at(5, 20), at(5, 31, 23), at(6, 1), at(6, 20)])

    def sample_attribute():
        return *choice(products), choice(attribute_names), choice(attribute_values)

    stored_rows = [sample_fitment(trims) for _ in range(150)]
    stored_rows += [("K1", "Alfa", *model, 2000, "GL") for model in models[:2]]
    stored_rows += [
        (code, "Alfa", "A", "B", y, "GL")
        for code in ("T1", "T2", "U")
        for y in (1, 2, 3)
    ]
    api_rows = [sample_fitment(trim_lists) for _ in range(80)] + stored_rows[-40:]
    feed_rows = [
        (
            *record,
            pulled_at,
            pulled_at + timedelta(minutes=choice([0, 59, 60, 1440, 1441, 12_000])),
        )
        for pulled_at in (at(6, 3, 3), at(6, 10, 3), at(6, 18), at(6, 24, 3))
        for code, manufacturer, *rest in rng.choices(api_rows, k=200)
        for record in [
            (
                code,
                choice(
                    [manufacturer, manufacturer, manufacturer, choice(manufacturers)]
                ),
                *rest,
            )
        ]
    ]
    feed_rows.append(("K1", None, "Only", "B", 2000, None, at(6, 12), at(6, 12)))
    aliases = [(choice(codes), choice(seller_codes)) for _ in range(30)]
    aliases += [(None, "void"), ("T1", "S10"), ("T2", "S10"), ("K2", "far9")]
    aliases += [(f"chain{n + step}", f"far{n}") for n in range(10) for step in (0, 1)]

    # The corrupt and wrong-schema files below are synthetic, like the rest of the data.
    csv_lines = [f"{code or ''},{seller_code or ''}" for code, seller_code in aliases]
    csv_files = [
        "\n".join(["Código Fabricante,Alias", *csv_lines]),
        '﻿\r\n"ALIAS",x,"codigo_fabricante",Alias\r\n"S,1",,"3/4"""\r\n\r\n07\r\n"",a, 7 ,b,c',
        "",
        "﻿\n\n",
        "Código Fabricante,Alias\n",
        "Código Fabricante;Alias\nK1;S10\n",
    ]
    workbooks = [
        workbook(
            [SHEET_HEADER, *[sample_attribute() for _ in range(60)], [], ["n", None, 7]]
        ),
        workbook([["Produto", "Preço"], ["x", 1]]),
        workbook([SHEET_HEADER])[:200],
        b"not a workbook",
    ]
    json_keys = [
        "Código Fabricante",
        "FABRICANTE",
        "marca",
        "Modelo",
        "Ano",
        "complemento",
    ]
    response_bodies = [
        json.dumps([dict(zip(json_keys, record)) for record in api_rows], indent=1),
        '[{"codigo_fabricante": 7, "ano": "todos", "marca": true, "modelo": 1.5, "x": {"y": []}},'
        ' {}, {"ANO": "2012", "Marca": "true", "complemento": ["GL"]}]',
        *[
            None,
            None,
            "[]",
            '{"erro": "x"}',
            "<html>",
            '[{"ano": 1}, 2]',
            '[{"ano": 1}',
        ],
    ]
    return {
        "vehicle_feed": feed_rows,
        "vehicle_store": [
            (*row, sample_load_time()) for row in stored_rows + stored_rows[:25]
        ],
        "product_attributes": [
            (n, *sample_attribute(), sample_load_time())
            for n in rng.sample(range(999), 500)
        ],
        "code_aliases": [
            (*alias, sample_load_time()) for alias in aliases + aliases[:6]
        ],
        "alias_files": [
            (n, "a.csv", at(7, 30 - n), text) for n, text in enumerate(csv_files * 2)
        ],
        "product_workbooks": [
            (n, "p.xlsx", at(7, n + 1), x) for n, x in enumerate(workbooks * 2)
        ],
        "api_responses": [
            (n, at(7, n + 1), 200, body) for n, body in enumerate(response_bodies * 2)
        ],
    }
