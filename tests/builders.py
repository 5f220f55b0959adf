"""Builders for small test inputs. All patients, values and curves are synthetic and have no clinical meaning."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sproutline.schemas import SD_COLUMNS
from sproutline.sources.tables import SCHEMAS

NAN = float("nan")
HOUR, DAY = 3_600_000, 86_400_000
BIRTH_EPOCH_MILLIS = 1_609_459_200_000
BIRTH_TIMESTAMP = datetime.fromtimestamp(BIRTH_EPOCH_MILLIS / 1000, UTC)

# (median, standard deviation, 10th percentile) of the flat test curves, by measure.
FLAT_CURVE_PARAMS = {
    "peso": (3.0, 0.25, 2200.0),
    "talla": (48.0, 2.0, 44.5),
    "pc": (34.0, 1.0, 31.5),
}


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` may be a table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append rows to the named tables in ``folder``, writing one new Parquet file per table."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        temp_path = table_dir / "_unfinished"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), temp_path)
        temp_path.rename(
            final_path
        )  # Rename atomically so a running stream never reads a partial file.
    return str(folder)


def timestamp_at_day(days: float) -> datetime:
    return BIRTH_TIMESTAMP + timedelta(days=days)


def make_mongo_date(millis: int | str | None) -> dict:
    return {"$date": {"$numberLong": None if millis is None else str(millis)}}


def make_visit(
    visit_id: int | None, day: float, weight=2500.0, length=46.0, head=33.0, **fields
) -> dict:
    visit_date = make_mongo_date(BIRTH_EPOCH_MILLIS + int(day * DAY))
    return {
        "V_id": visit_id,
        "AN_timestamp": visit_date,
        "AN_Talla": length,
        "AN_Peso": weight,
        "AN_PC": head,
    } | fields


def document(
    patient: str,
    visits: Sequence[dict | None] | None = (),
    *,
    born=BIRTH_EPOCH_MILLIS,
    weight=2000.0,
    sex=2,
    site=1,
    length=44.0,
    head=31.0,
    stay=2,
    gestation=259,
    chosen="1",
) -> dict:
    gestational_age = {"EIP_EG_DiasTotales": gestation, "EIP_EG_Selecciono": chosen}
    identification = {
        "Iden_FechaParto": make_mongo_date(born),
        "Iden_PesoParto": weight,
        "Iden_Sexo": sex,
        "Iden_Sede": site,
    }
    return {
        "_id": patient,
        "Identificacion": identification,
        "ExamenRecienNacido": {"ERN_Talla": length, "ERN_PC": head},
        "HospitalizacionDiagnostico": {"HD_TotalDiasHospital": stay},
        "Pediatria": {
            "ExamenInicialPediatria": {"EIP_EdadGestacionalAlNacer": gestational_age}
        },
        "Antropometria": None if visits is None else list(visits),
    }


def make_code_document(patient: str, site: int | None, code: int | None) -> dict:
    return {"_id": patient, "Identificacion": {"Iden_Codigo": code, "Iden_Sede": site}}


def make_sheet_row(site, code, **answers) -> dict:
    cells = {"Iden_Sede": site, "Iden_Codigo": code, **answers}
    return {name: None if cell is None else str(cell) for name, cell in cells.items()}


def as_json(record: dict) -> str:
    return json.dumps({**record, "_id": {"$oid": record["_id"]}}).replace("NaN", "null")


def make_export(export_id: int, day: float, record: dict | str | None) -> tuple:
    return (
        export_id,
        timestamp_at_day(day),
        as_json(record) if isinstance(record, dict) else record,
    )


def make_feed_entry(
    feed_id: int,
    patient: str | None,
    visit_id: int | None,
    day: float,
    weight=2500.0,
    **fields,
) -> dict:
    """Build a feed entry. ``received_at`` defaults to the visit timestamp."""
    visit = make_visit(
        visit_id,
        day,
        weight,
        AN_timestamp=timestamp_at_day(day),
        received_at=timestamp_at_day(day),
    )
    return {
        "feed_id": feed_id,
        "Paciente_ID": patient,
        "Iden_Sede": 1,
        **visit,
        **fields,
    }


def make_measurement(
    patient: str,
    visit_number: int,
    age: int | None,
    weight=2500.0,
    length=46.0,
    head=33.0,
) -> tuple:
    return patient, visit_number, length, weight, head, age


def patient(name: str, sex: int = 2, site: int = 1, code: int = 1, **answers) -> dict:
    return {
        "Paciente_ID": name,
        "Iden_Sexo": sex,
        "Iden_Sede": site,
        "Iden_Codigo": code,
        **answers,
    }


def make_flat_sd_curves(without: Sequence[int] = ()) -> list[dict]:
    return [
        {"standard": standard, "sex": sex, "measure": measure, "days": day}
        | {
            name: median + z * sd
            for z, name in enumerate(SD_COLUMNS, -3)
            if abs(z) <= max_z
        }
        for standard, days, max_z in (
            ("fenton", range(161, 351), 3),
            ("who", range(281, 701), 2),
        )
        for sex in ("ninos", "ninas")
        for measure, (median, sd, _) in FLAT_CURVE_PARAMS.items()
        for day in days
        if day not in without
    ]


def make_flat_percentile_curves(without: Sequence[int] = ()) -> list[dict]:
    return [
        {"sex": sex, "measure": measure, "days": day, "p10": p10}
        for sex in ("ninos", "ninas")
        for measure, (_, _, p10) in FLAT_CURVE_PARAMS.items()
        for day in range(161, 351)
        if day not in without
    ]


def curve_files(
    sd_curves: Iterable[dict], percentile_curves: Iterable[dict]
) -> dict[str, str]:
    """Return the CSV content of each curve, keyed by its path relative to the curve directory."""
    files: dict[str, str] = {}
    for row in sd_curves:
        path = "curvas_desviaciones_{standard}/z_scores_{measure}_{sex}_{standard}.csv".format(
            **row
        )
        cells = ",".join(str(row.get(name) or "") for name in SD_COLUMNS)
        files[path] = (
            files.get(path, f",days,{','.join(SD_COLUMNS)}\n")
            + f"0,{row['days']},{cells}\n"
        )
    for row in percentile_curves:
        path = (
            "curvas_percentiles_fenton/percentiles_{measure}_{sex}_fenton.csv".format(
                **row
            )
        )
        files[path] = files.get(path, ",days,10\n") + f"0,{row['days']},{row['p10']}\n"
    return files


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_workbook(rows: dict[int, Sequence] | Sequence[Sequence]) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet, stored as ``sheet2.xml`` (``sheet1.xml`` is a decoy).

    Each cell is None (skipped), a number, a shared string, or a (cell type, inner XML) tuple.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            shared_strings.append(value)
            value = ("s", f"<v>{len(shared_strings) - 1}</v>")
        cell_type, inner_xml = (
            value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
        )
        return f'<c r="{address}" t="{cell_type}">{inner_xml}</c>'

    def render_sheet(rows_by_number: dict[int, Sequence]) -> str:
        body = ""
        for row_number, values in rows_by_number.items():
            cells = (
                render_cell(f"{chr(65 + i)}{row_number}", v)
                for i, v in enumerate(values)
                if v is not None
            )
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
        return f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="rId{rel_id}" Type="{office_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(elements)}</Relationships>'

    base_uri = "http://schemas.openxmlformats.org"
    office_ns = f"{base_uri}/officeDocument/2006/relationships"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    sheets = '<sheets><sheet name="Data" r:id="rId2"/><sheet name="Decoy" r:id="rId1"/></sheets>'
    members = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{office_ns}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            {1: ["Iden_Codigo", "Iden_Sede"], 2: [-1, -1]}
        ),
        "xl/worksheets/sheet2.xml": render_sheet(
            rows if isinstance(rows, dict) else dict(enumerate(rows, 1))
        ),
    }
    members["xl/sharedStrings.xml"] = (
        f"<sst {main_xmlns}>{''.join(f'<si><t>{escape(t)}</t></si>' for t in shared_strings)}</sst>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
