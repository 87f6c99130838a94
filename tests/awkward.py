"""Small edge-case tables for tests. All data, including the malformed files and requests, is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from shoalkit.sources.tables import COMPONENTS, MEASURES

START = datetime(2024, 3, 1, 22, 30, tzinfo=UTC)
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "BDL",
    "-",
    "<1.8",
    "1,600",
    "1d",
    "NAN",
    "1e999",
    "0x10",
    "7\n",
    "\t7",
    "٣",
    "1_0",
]
EDGE_CASE_NUMBERS = [" 7 ", "+3", ".5", "5.", "1.6E+03", "-99", "-0"]
TEXTS = [
    None,
    "",
    "LAKE",
    "lake",
    "LAKE ",
    "TANK",
    "WETLAND",
    "é",
    "é",
    "～",
    "\U0001f30a",
    'a,"b"\n\\',
]


def _ids(count: int) -> np.ndarray:
    """Generate non-consecutive IDs that are too large to represent exactly as doubles."""
    return 2**60 + 7 * np.arange(count)


def _sample_values(rng: np.random.Generator, values: list, count: int) -> list:
    return [values[index] for index in rng.integers(len(values), size=count)]


def _generate_readings(rng: np.random.Generator, count: int = 240) -> dict:
    offsets = rng.integers(3, size=count) * 4
    columns = {
        "row_id": _ids(count),
        "stn_code": _sample_values(rng, [None, 1, 1, 1, 2, 3, 2**40], count),
    }
    columns |= {"name_of_monitoring_location": pa.nulls(count, pa.string())}
    columns |= {
        name: _sample_values(rng, TEXTS, count)
        for name in ("type_water_body", "state_name")
    }
    for index, name in enumerate(MEASURES):
        values = [
            f"{value:.2f}"
            for value in offsets * (index % 3) + rng.lognormal(1, 0.6, count)
        ]
        for row in rng.choice(count, 8):
            values[row] = _sample_values(rng, EDGE_CASE_CELLS + EDGE_CASE_NUMBERS, 1)[0]
        columns[name] = values[: 2 * count // 3] + [f"{index + 2}.1"] * (count // 3)
    columns["min_ph"] = _sample_values(rng, ["0.1"] * 30 + [None], count)
    columns["min_nitrate_n_nitrite_n"] = _sample_values(
        rng, ["0.3"] * 12 + ["4", "0"], count
    )
    return columns


def _files() -> dict:
    header = "STN Code,Name of Monitoring Location,State Name," + ",".join(MEASURES[2:])
    lines = [
        ",".join([str(row), "X", "Y", *(str(row * col % 17) for col in range(1, 15))])
        for row in range(40)
    ]
    file_specs = [
        ("a.csv", 5, f"{header}\n" + "\n".join(lines)),
        ("a.csv", 1, f"{header}\r\n" + "\r\n".join(lines[:3]) + "\r\n"),
        ("b.csv", 1, f"{header}\n{lines[1]}\n{lines[1]}\n"),
        ("b.csv", 2, ""),
        ("c.csv", 3, f"{header}\n{lines[2]}"),
        ("c.csv", 3, f"{header}\n{lines[3]}"),
        ("C.csv", 0, header),
        ("d.csv", 0, "\n\r\n"),
        (
            "e.csv",
            0,
            '\r\n"STN\nCode",\xa0State Name? ,Min pH,min_ph,NA,,Max pH,Name of Monitoring Location,?\n'
            ' 12 ,"two\nlines",7,1,x,y,8,"say ""hi"", c\xf4t\xe9\\",z\n\n'
            "1234567890123456789,NA,BDL,1,x,y, 9 ,,z\r\n"
            'S-1,"NA","",1,x,y,1e3,a"b,z\n'
            "1,2,3,4,5,6,7,8,9,\n"
            '""\n \n,,,,\n'
            '7,a\rb,1,1,1\n8,"a\r\nb",n/a,1,1,1',
        ),
    ]
    return {
        "file_id": _ids(len(file_specs)),
        "file_name": [name for name, _, _ in file_specs],
        "exported_at": [START + timedelta(days=days) for _, days, _ in file_specs],
        "content": [text.encode("latin-1") for _, _, text in file_specs],
    }


def _points(rng: np.random.Generator, count: int = 240) -> np.ndarray:
    """Generate three Gaussian clusters, two outliers and one point duplicated across a third of the rows."""
    points = (
        rng.normal(size=(count, 5)) * 0.25 + np.eye(5)[rng.integers(3, size=count)] * 3
    )
    points[rng.choice(count, count // 3, replace=False)] = [3.1, 0.1, 0.0, 0.1, 0.1]
    points[:4] = [
        [9, 9, 9, 9, 9],
        [-8, 0, 0, 0, 7],
        [0, 3, 0, 0, 0],
        [-0.0, 3, 0, 0, 0],
    ]
    return points


def _build_saved_model_tables(points: np.ndarray) -> dict[str, dict]:
    ids = _ids(len(points))
    base_centres = np.eye(5) * 3
    centres_by_model = {
        "kmeans_k3": [base_centres[0], base_centres[1], base_centres[0] * 99],
        "kmeans_k8": [*base_centres, *base_centres[:3]],
        "fuzzy_k2": [points[2], points[2]],
        "fuzzy_k3": base_centres[:3],
        "som_k3": points[:300:3],
    }
    nodes = [
        (name, node_no, centre)
        for name, centres in centres_by_model.items()
        for node_no, centre in enumerate(centres)
    ]
    cluster_ids = points[:, :3].argmax(axis=1)
    labels_by_model = {
        "ward_k3": dict(zip(ids[:-9], cluster_ids)) | {5: 0},
        "dbscan_fine": dict(
            zip(ids, np.where(np.arange(len(points)) % 5, cluster_ids * 4, -1))
        )
        | {ids[1]: 77},
        "dbscan_wide": dict(zip(ids, np.minimum(cluster_ids, 1) - 1)),
        "hdbscan_k3": {ids[2]: 0, ids[3]: 1},
        "hdbscan_copy": {ids[2]: 0, ids[3]: 1},
        "it's all noise": dict.fromkeys(ids[:9], -1),
        "spectral_k3": {5: 0, 6: 1},
    }
    label_rows = [
        (point_id, name, label)
        for name, labels in labels_by_model.items()
        for point_id, label in labels.items()
    ]
    model_names = [
        *centres_by_model,
        *labels_by_model,
        "gmm_k3",
        "gmm_lost",
        "kmeans_lost",
        "dbscan_lab",
    ]
    return {
        "saved_models": {
            "model_name": model_names,
            "algorithm": [
                name.split("_")[0] if "_" in name else "dbscan" for name in model_names
            ],
            "eps": [1.2] * len(model_names),
            "min_samples": pa.nulls(len(model_names), pa.int32()),
        },
        "saved_centres": {
            "model_name": [name for name, _, _ in nodes],
            "node_no": np.int32([node_no for _, node_no, _ in nodes]),
            "cluster_no": np.int32(
                [
                    node_no % 3 if name == "som_k3" else node_no
                    for name, node_no, _ in nodes
                ]
            ),
            **dict(zip(COMPONENTS, np.array([centre for _, _, centre in nodes]).T)),
        },
        "saved_mixtures": {
            "model_name": ["gmm_k3"] * 3,
            "cluster_no": np.int32([0, 1, 2]),
            "weight": [0.5, 0.3, 0.2],
            **dict(zip(COMPONENTS, base_centres[:3].T)),
            "covariance": [
                ((np.eye(5) + 0.3) * scale).ravel() for scale in (1e-6, 0.01, 0.05)
            ],
        },
        "saved_labels": {
            "point_id": [point_id for point_id, _, _ in label_rows],
            "model_name": [name for _, name, _ in label_rows],
            "cluster_no": np.int32([label for _, _, label in label_rows]),
        },
    }
