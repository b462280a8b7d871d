"""Small hand-built input tables for rule tests.

All page markup, names, addresses and URLs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

SITE = "https://parts.example.test"

LANDED = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
LINKS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("link_found", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("part_name", T.StringType()),
        T.StructField("part_slug", T.StringType()),
        T.StructField("ic_description", T.StringType()),
    ]
)
OPTIONS = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField(
            "parts",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("slug", T.StringType())])),
        ),
        T.StructField("load_failed", T.BooleanType()),
    ]
)
MARKER = T.StructType([T.StructField("year", T.StringType()), T.StructField("make", T.StringType())])


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, 0, 0)


def write_table(spark, folder: str, name: str, rows, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def page(body: str, apps: str = "", yards: str = "") -> str:
    return (
        "<!DOCTYPE html><html><head><title>t</title><script>var a=1;</script></head><body>"
        f'<nav><a href="/">Home</a></nav><div id="applications-facet"><div class="panel-body">{apps}</div></div>'
        f'<div id="yard-facet"><ul>{yards}</ul></div>{body}</body></html>'
    )


def old_item(
    name="Engine Assembly",
    href="https://parts.example.test/itemdetail?id=1",
    price="$ 100",
    address="<strong>Acme Yard</strong><br>1 Main St<br>St. Louis, MO, USA<br>(555) 000-0000",
    cells=("A", "Vin:ABC123", ["A1234", "BLUE", "Left"]),
    img='src="https://img.example.test/ab12/images/1.jpg"',
    script='var g=[{"src":"https://img.example.test/x/1.jpg"},{"src":"https://img.example.test/x/2.jpg"}];',
    tooltip="Runs well",
) -> str:
    grade, vin, tokens = cells
    href_attr = f' href="{href}"' if href is not None else ""
    addr = f'<div class="item-company-address">{address}</div>' if address is not None else ""
    scr = f"<script>{script}</script>" if script is not None else ""
    tip = f'<a id="tool-tip" href="#" data-original-title="{tooltip}">Show Info</a>' if tooltip else ""
    return (
        f'<form class="list-item"><table><tr><td><img {img}></td>'
        f'<td><a title="{name}"{href_attr}>{name}</a><div class="buy-panel-sell-price">{price}</div></td>'
        f"<td>120K</td><td>{grade}</td><td><b>{vin}</b><br>{'<br>'.join(tokens)} "
        f'<span>Stock# <a class="stockno-link" href="#">St-1</a></span> {tip}</td></tr></table>{addr}{scr}</form>'
    )


def new_table(rows: list[str], address: str | None = "<strong>Table Yard</strong><br>2 Side St<br>Dayton, OH 45402") -> str:
    addr = f'<div class="item-company-address">{address}</div>' if address is not None else ""
    return f'{addr}<table class="table table-bordered"><thead><tr><th>x</th></tr></thead><tbody>{"".join(rows)}</tbody></table>'


def new_row(
    price="$ 100",
    tokens=("Vin: XYZ789", "Rear", "4X4"),
    img='src="https://img.example.test/cd34/inventory/1.jpg"',
    cells=5,
    item=1,
) -> str:
    tds = [
        f"<td><img {img}></td>",
        f'<td><a href="https://parts.example.test/itemdetail?id={item}">Transmission Assembly</a>'
        f'<span class="buy-panel-sell-price">{price}</span></td>',
        "<td>90000</td>",
        "<td>B</td>",
        f"<td>{'<br>'.join(tokens)}</td>",
    ]
    return "<tr>" + "".join(tds[:cells]) + "</tr>"
