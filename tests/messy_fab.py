"""Generate all input tables for a small fab, with frequent edge cases and malformed data.

All names, values and corrupt files are synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests import builders as make
from tests.builders import INF, NAN, at

CHAMBERS = ["T1/PM1", "T1/PM1", "T1/PM2", "Tü/A/B", "T1", "t1/pm1", "T1/PM1/spare"]
SENSORS = [
    "StageTemp",
    "Stage Temp.",
    "RF Vpp",
    "RF-Vpp",
    "N2/H2, %",
    "Hour",
    "(µm)",
    "-",
    "a`b",
]
RECIPES = [
    ("SYS", "MAIN"),
    ("SYS", "MAIN"),
    ("SYS", "ASH"),
    ("", "ASH"),
    (None, "MAIN"),
]
TEXT_CELLS = ["", "NaN", "---", "inf", "1e999", '"2,5"', '"7.5"', " 4 ", "-0.0"]
TEXT_NUMBERS = ["32,5", " 1e1 ", "NaN", "+.5", "1d", ""]
EDGE_CASE_YIELDS = [0.0, 100.0, 100.1, 999.0, -5.0]


class MessyFabGenerator:
    """Generates the input tables from a random seed and writes them as Parquet."""

    def __init__(self, output_dir: Path, seed: int):
        self.folder = output_dir
        self.random = random.Random(seed)

    def write(self) -> str:
        self._equipment()
        self._archives(self._runs())
        self._landed_ticks()
        self._catalog_inputs()
        self._wafer_params()
        self._step_wafers()
        self._yield_wafers()
        return str(self.folder)

    def _store(self, table_name, rows, schema=None, repeats=0.0):
        rows = [
            copy
            for row in rows
            for copy in [row] * (1 + (self.random.random() < repeats))
        ]
        self.random.shuffle(rows)
        make.write(self.folder / f"{table_name}.parquet", schema or table_name, rows)

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _sometimes(self, value, *edge_cases, share=0.1):
        return self._pick(*edge_cases) if self.random.random() < share else value

    def _number(self, value):
        return self._sometimes(value, None, NAN, INF, -INF)

    def _some_sensors(self):
        return self.random.sample(SENSORS, self.random.randint(2, 6))

    def _equipment(self):
        self._store(
            "equipment_nodes",
            [
                make.node("t1", None, "tool", "T1"),
                make.node("t1b", None, "importedtool", "T1"),
                make.node("t2", "t1", "tool", "Tü"),
                make.node("t3", None, "Tool", "T3"),
                make.node("t4", None, "tool", None),
                *[make.node(f"c{n}", "t1", "chamber", f"PM{n}") for n in (1, 2)],
                make.node("c3", "t1b", "chamber", "PM1"),
                make.node("c4", "t2", "chamber", "A/B"),
                make.node("c5", "t2", "chamber", None),
                *[
                    make.node(f"c{parent_id}", parent_id, "chamber", "PM9")
                    for parent_id in ("t3", "t4", "x")
                ],
            ],
        )
        groups = [
            make.sensor_group(
                "Process", *SENSORS[:-2], None, "Flow@", "STEP No", "RF Vpp"
            ),
            make.sensor_group("Fast", "Quick", is_hsm=True),
            make.sensor_group(None, "-", "a`b"),
            make.sensor_group("OES", "RF Vpp", "STEP Line", "Line (10ms)"),
            make.sensor_group("OES_n", "Hidden", is_hsm=None),
            {"extra": 1},
        ]
        responses = {
            "c1": json.dumps(groups),
            "c2": json.dumps(groups)[:-9],
            "c3": json.dumps(groups[0]),
            "c4": json.dumps(groups[2:]),
            "c5": None,
        }
        rows = [
            {"node_id": node_id, "response_json": response}
            for node_id, response in responses.items()
        ]
        self._store("sensor_responses", rows)

    def _runs(self):
        runs = [
            make.run(
                f"j{n}",
                at(self._sometimes(self.random.uniform(0, 4), 1, 2)),
                self._pick(*CHAMBERS),
                slot=self._sometimes(n, None),
                end_time=self._sometimes(at(5 + n), None, share=0.4),
                **dict(zip(("system_recipe", "process_recipe"), self._pick(*RECIPES))),
            )
            for n in range(30)
        ]
        runs += [run | {"jid": f"{run['jid']} twin"} for run in runs[:3]]
        self._store("process_runs", runs, repeats=0.2)
        return runs

    def _trace(self):
        columns = self._some_sensors() + self._some_sensors()[:1] + ["Unselected"]
        columns += [
            col for col in ("Time", "Step", "Sequence") if self.random.random() < 0.9
        ]
        self.random.shuffle(columns)

        def make_csv_line(n):
            timestamp = f"2025-03-30 02:00:{n:02d}.25"
            metadata = {"Time": timestamp, "Step": str(n // 3), "Sequence": str(n)}
            cells = [
                metadata.get(col, f"{self.random.gauss(5, 2):.3f}") for col in columns
            ]
            cells = [self._sometimes(cell, *TEXT_CELLS, share=0.3) for cell in cells]
            return ",".join(
                self._sometimes(cells, cells[:2], [*cells, "9"], [], [""] * 3)
            )

        header = ",".join(
            f'"{col}"' if "," in col or self._pick(0, 1) else col for col in columns
        )
        lines = [header, *map(make_csv_line, range(self.random.randint(0, 9)))]
        return self._sometimes(
            make.trace_csv(*lines, line_end=self._pick("\n", "\r\n")), "", "a,b"
        )

    def _archives(self, runs):
        filenames = [
            *map(make.trace_name, runs),
            "notes.txt",
            "tickdata_x.csv",
            "TICKDATA_y.csv",
        ]
        archives = []
        for export_id in range(40):
            members = [
                (self._pick(*filenames), self._trace()) for _ in range(export_id % 5)
            ]
            content = make.zip_members(*members)
            corrupted = content.replace(b"no comma", b"no c0mma")
            content = self._sometimes(
                content, None, b"", content[:-30], corrupted, share=0.2
            )
            sensor_set = self._pick("process", "process", "oes")
            archives.append(make.archive(export_id, content, sensor_set))
        self._store("trace_archives", archives)

    def _landed_ticks(self):
        ticks = []
        for delivery in range(90):
            jid = f"j{self._sometimes(delivery, 0, 1, share=0.2)}"
            hour = self._pick(0, 1, 2, 4, 4.5)
            run_fields = dict(
                zip(("system_recipe", "process_recipe"), self._pick(*RECIPES))
            )
            run_fields["carrier_id"] = self._pick(*"ABCDE", None)
            run_fields["tool_chamber"] = self._pick(*CHAMBERS)
            sensors = [self._sometimes(name, None) for name in self._some_sensors()]
            for n in range(self.random.randint(1, 9)):
                readings = [
                    (s, self._number(round(self.random.gauss(3, 1), 1)))
                    for s in sensors
                ]
                tick_fields = {
                    "tick_time": self._sometimes(
                        at(hour) + timedelta(seconds=n // 2 * 1.5), None
                    ),
                    "step_no": self._sometimes(n // 5, None),
                    "cjid": self._pick(None, "a", "b"),
                }
                readings = self._sometimes(readings, None, [])
                ticks.append(
                    make.tick(jid, hour, readings, **run_fields, **tick_fields)
                )
        self._store("landed_ticks", ticks, repeats=0.1)

    def _catalog_inputs(self):
        def make_sensor_list():
            names = [self._sometimes(name, None) for name in self._some_sensors()]
            return self._sometimes(names, None, [], share=0.2)

        hours = (0, 1, 2, 3, 4, 4.5)
        manifests = [
            make.manifest(
                self._pick(*CHAMBERS, "T1/"), self._pick(*hours), make_sensor_list()
            )
            for _ in range(40)
        ]
        self._store("sensor_manifests", manifests, repeats=0.1)
        entities = [
            *[
                ("equipment", tool, self._pick(None, "x"))
                for tool in ("T1", "T1", "Tü", "idle")
            ],
            *[("chamber", "T1", name) for name in ("PM1", "PM2", "", None)],
            ("chamber", "Tü", "A"),
            *[("recipe", *recipe) for recipe in RECIPES[1:4]],
        ]
        initial_labels = [
            (*entity, self._pick("a", "a-b", "b"), -1) for entity in entities
        ]
        label_values = ("b-a", "fin cut/ü*", "", None)
        update_hours = (0.5, 1, 2, 4, 9)
        updates = [
            (
                *self._pick(*entities),
                self._pick(*label_values),
                self._pick(*update_hours),
            )
            for _ in range(10)
        ]
        self._store("catalog_labels", make.labels(*initial_labels[1:], *updates))

    def _wafers(self, count):
        """Yield ``(wafer_id, lot_id, chamber, hour, a, b)``; signals a and b include a lot effect."""
        lot_effects = [self.random.gauss(0, 1) for _ in range(30)]
        for n in range(count):
            lot = self._pick(0, *[self.random.randrange(14)] * 2)
            signals = [
                lot_effects[lot + offset] + self.random.gauss(0, 1)
                for offset in (0, 15)
            ]
            lot_id = self._sometimes(f"L{lot}", None, "", f"l{n}")
            chamber = self.random.randrange(3)
            hour = self.random.randrange(9)
            yield f"w{n % 140}", lot_id, chamber, hour, *signals

    def _wafer_params(self):
        rows = [
            {
                "wafer_id": wafer_id,
                "carrier_id": lot_id,
                "tool_chamber": self._sometimes(
                    f"T1/PM{chamber}", None, "", wafer_id, share=0.05
                ),
                "start_time": self._sometimes(at(hour), None),
                "response": self._number(
                    a + 2 * chamber + hour / 3 + self.random.gauss(0, 1)
                ),
                "step1_cause_avg": self._number(1e6 + a),
                "step1_noise_max": self._number(b),
                "step2_by_chamber_min": self._number(0.1 * chamber),
                "step2_by_lot_area": self._number(0.1 * len(lot_id or "")),
                "step3_constant_range": self._number(0.1),
                "step3_empty_avg": self._number(None),
                "step4_rare_stddev": self._sometimes(None, a, share=0.03),
                "step4_zero_median": self._pick(0.0, -0.0),
                "step5_disguised_avg": self._number(a - 3 * chamber),
                "step6_spiky_max": self._sometimes(a, 1e7, share=0.01),
                "step10_rf_hours_avg": self._number(float(min(hour, 5))),
            }
            for wafer_id, lot_id, chamber, hour, a, b in self._wafers(160)
        ]
        id_schema = "wafer_id string, carrier_id string, tool_chamber string, start_time timestamp_ntz"
        schema = ", ".join(
            [id_schema, *(f"{name} double" for name in list(rows[0])[4:])]
        )
        self._store("wafer_params", rows, schema, repeats=0.1)

    def _step_wafers(self):
        rows = []
        for wafer_id, lot_id, chamber, hour, a, b in self._wafers(160):
            start_time = f"{at(hour):%Y-%m-%d %H:%M:%S}"
            string_fields = {
                "wafer_id": wafer_id,
                "lot_id": lot_id,
                "split_group": self._sometimes(self._pick("A", "B"), None),
                "etch_time": self._sometimes(
                    start_time, None, "2025-02-30 10:00:00", f" {start_time} "
                ),
                "late_time": self._sometimes(
                    start_time, "n/a", start_time[:10], f"{start_time}.5"
                ),
                "no_time": "n/a",
                "etch_tool": self._sometimes(f"T{chamber}", None, wafer_id, share=0.05),
                "text_max": self._sometimes(f"{a + b:.4f}", *TEXT_NUMBERS),
            }
            numeric_fields = {
                "response": a + b + 2 * chamber + self.random.gauss(0, 0.5),
                "cause_meant": a,
                "twin_min": a + self.random.gauss(0, 0.05),
                "mirror_range": self.random.gauss(0, 0.05) - a,
                "second_area": b,
                "by_module_stddev": 0.1 * chamber,
                "constant_meant": 0.1,
                "rare_median": self._sometimes(None, b, share=0.03),
                "empty_max": None,
            }
            rows.append(
                string_fields
                | {name: self._number(value) for name, value in numeric_fields.items()}
            )
        schema = ", ".join(
            [
                *(f"{n} string" for n in string_fields),
                *(f"{n} double" for n in numeric_fields),
            ]
        )
        self._store("step_wafers", rows, schema, repeats=0.1)

        indicators = [*list(numeric_fields)[1:], "text_max", "absent", "twin_min"]
        entries = [
            ("absent", "etch", "start_time"),
            *[(col, "etch", "start_time") for col in ("etch_time", "late_time")],
            ("etch_tool", "etch", "pequipment"),
            ("split_group", "etch", "chamber"),
            ("late_time", "clean", "start_time"),
            ("split_group", "clean", "Chamber"),
            ("no_time", "untimed", "start_time"),
            ("etch_time", "", "start_time"),
            ("lot_id", "etch", None),
            *[(col, "etch", "indicator") for col in indicators],
            *[
                (col, step, "indicator")
                for step in ("clean", "untimed", "", None, "x")
                for col in indicators[:4]
            ],
        ]
        column_mapping = [
            dict(
                zip(("column_title", "process_step", "column_type"), entry), entry_no=n
            )
            | {"block_id": self._pick(None, "B1")}
            for n, entry in enumerate(entries)
        ]
        self._store("step_columns", column_mapping)

    def _yield_wafers(self):
        id_schema = "wafer_id string, lot_id string, tested_at timestamp_ntz, product_code string"
        feature_schema = "pcm_avg_a double, pcm_std_b double, pcm_avg_flat double, pcm_std_zero double"
        schema = f"{id_schema}, {feature_schema}"
        for table_name, label_schema in (
            ("yield_wafers", ", yield_pct double"),
            ("new_wafers", ""),
        ):
            rows = [
                {
                    "wafer_id": wafer_id,
                    "lot_id": lot_id,
                    "tested_at": self._sometimes(at(hour), None),
                    "pcm_avg_a": self._number(a**5),
                    "pcm_std_b": self._number((a + b) ** 5),
                    "pcm_avg_flat": self._number(float(len(table_name))),
                    "pcm_std_zero": self._sometimes(0.0, b),
                    "yield_pct": self._number(
                        self._sometimes(94 + a, *EDGE_CASE_YIELDS)
                    ),
                }
                for wafer_id, lot_id, _, hour, a, b in self._wafers(160)
            ]
            self._store(table_name, rows, schema + label_schema, repeats=0.1)
