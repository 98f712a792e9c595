"""Small edge-case tables dominated by nulls, ties, duplicates, hot keys and boundary values.

All names, plates, images and malformed messages are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

from tests.support.tables import START, at

CAMERA_IDS = [
    "cam_01",
    "cam_01",
    "cam_01",
    "cam_02",
    "cam_04",
    "cam_04",
    "cam_08",
    "CAM_01",
    "cam_01 ",
    "",
    "ghost",
]
COLORS = ["White", "white", " White", "", None, "Grün"]
OWNERS = [
    "Fleet",
    "Fleet",
    "O'Hara",
    'The "Boss"',
    "Two\nLines",
    " padded ",
    "Жен",
    "a,b",
    "",
    None,
]
PATHS = ["a/b/c.png", "c.png", "folder/", "C:\\cars\\c.png", "", None]
NUMBERS = [
    "12",
    " 7.50 ",
    "-3",
    "007",
    "1e3",
    "1.",
    ".5",
    "+1",
    "\t4",
    "４",
    "9" * 19,
    "",
    None,
]
RULE_NAMES = ["Red Light", "red light", "Parking", "", "Überholen " * 5, None]
DETECTION_TIMESTAMPS = [
    "2025-03-09T08:00:00",
    "2025-03-09 08:00:00.5",
    "2025-03-09T23:59:59.123456",
    "2025-03-09T08:00:00.1234567",
    "2025-02-30T08:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09T08:00:60",
    "2025-03-09T08:00:00Z",
    "2025-03-09T08:00:00\n",
    "yesterday",
    "",
    None,
]
SNAPSHOTS = [
    "QUJD",
    "QUI=",
    "QQ==",
    "QUJD" * 40,
    "QUJ",
    "QU JD",
    "QUJD\n",
    "Q===",
    "@@@@",
    "",
    None,
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"[]",
    b"17",
    b"\xff\xfe",
    b'{"camera_id": "cam_01"',
    b"{} {}",
    b"{},{}",
    b"{}x",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "cameras": generator.cameras(),
        "camera_groups": [
            {"group_name": name} for name in ("North", "North", "Empty", "", None)
        ],
        "road_rules": [
            {"id": 1, "rule_name": "Red Light", "fine": 750.5},
            {"id": 2, "rule_name": "Überholen " * 5, "fine": 1e7},
            {"id": 3, "rule_name": "Wrong Way", "fine": None},
            {"id": 5, "rule_name": "Warning", "fine": 0.0},
        ],
        "cars": [generator.car(car_id) for car_id in range(2, 60) if car_id % 7],
        "violations": generator.with_copies(
            [generator.violation() for _ in range(300)]
        ),
        "registry_edits": [generator.edit(edit_id) for edit_id in range(220)],
        "violation_docs": [generator.document(index) for index in range(400)],
        "ocr_candidates": generator.with_copies(generator.readings()),
        "signal_changes": generator.with_copies(
            [generator.change(change_id) for change_id in range(250)]
        ),
        "blobs": generator.with_copies(
            [
                row
                for camera_id in sorted(set(CAMERA_IDS))
                for row in generator.blobs(camera_id)
            ]
        ),
        "frame_messages": generator.with_copies(
            [generator.message(index) for index in range(300)]
        ),
        "frame_files": [],
    }


class _EdgeCaseGenerator(Random):
    def pick(self, *values: object):
        return self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def seconds(self) -> float:
        """Return an offset in seconds near an hour boundary or one of several midnights, two of them a week apart."""
        boundary = self.pick(3600, 86_400, 86_400, 8 * 86_400, 20 * 86_400)
        return boundary + self.randint(-7, 7) + self.pick(0, 0, 0, 0.001, 0.5)

    def time(self) -> datetime:
        return at(self.seconds())

    def plate(self) -> str | None:
        clean = self.pick("ZQ12AB", "XV1", "ZQ12A") + "".join(
            self.choices("012", k=self.randint(2, 4))
        )
        dirty = (
            clean.lower(),
            " - ".join(clean),
            "straße 1",
            "ｚｑ１２",
            "mini 1",
            "A-1",
            "A" * 15,
            "A" * 16,
            "",
            None,
        )
        return self.pick("ZQ12AB000", clean, clean, self.choice(dirty))

    def cameras(self) -> list[dict]:
        detectors = {
            "cam_01": "red_light",
            "cam_02": "red_light",
            "cam_04": "direction",
            "cam_08": "direction",
        }
        detectors |= {"": "Red_Light", "quiet": "direction", "unset": None}
        return [
            {
                "id": camera_id,
                "detector": detector,
                "cam_location": self.choice(OWNERS),
                "feed": self.pick("a.mp4", "", None),
                "cam_group": self.pick("North", "north", "", None),
                "coordinate_x": self.pick(0.0, -0.0, 1.5, None),
                "diff_threshold": self.pick(6, None),
                "dynamic_baseline": {"cam_02": True}.get(camera_id),
            }
            for camera_id, detector in detectors.items()
        ]

    def car(self, car_id: int) -> dict:
        return {
            "id": car_id,
            "color": self.choice(COLORS),
            "first_sighted": self.pick("cam_02", None),
            "license_image": self.pick("l.png", "", None),
            "license_number": self.plate(),
            "car_image": self.pick("c.png", "", None),
            "num_rules_broken": self.pick(0, 3, None),
            "car_owner": self.choice(OWNERS),
        }

    def car_id(self) -> int | None:
        return self.pick(2, 2, None, *self.choices(range(70), k=4))

    def violation(self) -> dict:
        return {
            "camera": self.pick(None, *CAMERA_IDS),
            "car": self.car_id(),
            "rule_id": self.pick(1, 1, 2, 3, 4, 5, None),
            "violation_time": self.pick(
                None, at(86_400), at(86_400), self.time(), self.time()
            ),
            "cleared": self.pick(False, False, True, None),
        }

    def edit(self, edit_id: int) -> dict:
        common_kinds = [
            "add_car",
            "add_violation",
            "add_rule",
            "add_camera",
            "clear_violation",
            "rekey_car",
        ]
        rare_kinds = [
            "delete_car",
            "delete_car",
            "rekey_camera",
            "rekey_rule",
            "delete_camera",
            "delete_rule",
        ]
        kind = self.choice(rare_kinds if self.random() < 0.06 else common_kinds)
        form = {
            "color": self.choice(COLORS),
            "license_number": self.plate(),
            "car_owner": self.choice(OWNERS),
            "car_text": self.pick("2", " 02 ", self.choice(NUMBERS)),
            "rule_text": self.pick("1", "3", self.choice(NUMBERS)),
            "rule_name": self.choice(RULE_NAMES),
            **{
                name: self.choice(PATHS)
                for name in ("license_image", "car_image", "feed")
            },
            **{
                name: self.choice(NUMBERS) for name in ("fine_text", "x_text", "y_text")
            },
        }
        return {
            **self.violation(),
            "edit_id": edit_id,
            "edit_kind": kind,
            "submitted_at": self.time(),
            "new_camera": self.pick(None, *CAMERA_IDS),
            "new_car": self.car_id(),
            "new_rule_id": self.pick(1, 2, 3, 9, None),
            "form": None if self.random() < 0.05 else form,
        }

    def document(self, index: int) -> dict:
        edge_case_time = self.pick(
            None, -1.0, 0.0, 4e9, 4.1e9, float("nan"), float("inf")
        )
        return {
            "violation_id": self.document_id(index),
            "camera_id": self.pick(None, *CAMERA_IDS),
            "violation_type": self.pick(
                "Red Light Crossing", "Red Light Crossing", "Wrong Direction", "", None
            ),
            "frame_time": (
                edge_case_time
                if self.random() < 0.1
                else START.timestamp() + self.seconds()
            ),
            "detected_at": self.choice(DETECTION_TIMESTAMPS),
            "snapshot_size": self.pick(None, 0, 4, 256, 768, 12688, -256, 10**12),
            "car_snapshot_base64": self.choice(SNAPSHOTS),
            "license_plate": self.plate(),
        }

    @staticmethod
    def document_id(index: int) -> str:
        return f"{index * 0x9E3779B97F4A7C15F39CC061 % 16**24:024x}"

    def readings(self) -> list[dict]:
        return [
            {
                "crop_id": self.document_id(index),
                "attempt": attempt,
                "pos": pos,
                "raw_text": self.plate(),
                "confidence": self.pick(
                    None, float("nan"), 0.0, 0.29, 0.3, 0.3, 0.7, 0.7, 1.0
                ),
            }
            for index in range(300, 450)
            for attempt in self.pick([1], [2], [1, 2])
            for pos in range(self.randint(1, 3))
        ]

    def change(self, change_id: int) -> dict:
        action = self.pick(
            "red", "green", "toggle", "toggle", "toggle", "RED", "amber", "", None
        )
        camera_id = self.choice(CAMERA_IDS)
        return {
            "change_id": change_id,
            "camera_id": camera_id,
            "changed_at": self.time(),
            "signal_action": action,
        }

    def blobs(self, camera_id: str) -> list[dict]:
        """Generate blobs that jitter around the detection lines, in frames spanning a chunk boundary."""
        y_positions = (
            (190, 191, 192, 240, 287, 288, 289)
            if camera_id in ("cam_04", "cam_08")
            else (45, 144, 145, 147, 150)
        )
        rows, seq = [], 65_400
        for _ in range(120):
            seq += self.pick(1, 1, 1, 1, 2, 5, 6)
            for blob_idx in range(self.randint(1, 3)):
                cx = self.pick(100, 130, 300, 450)
                cy = self.choice(y_positions)
                w = self.pick(40, 41, 60)
                h = self.pick(40, 41, 110)
                box = {
                    "x": cx - w // 2,
                    "y": cy - h // 2,
                    "w": w,
                    "h": h,
                    "cx": cx,
                    "cy": cy,
                }
                area = self.pick(
                    499.5,
                    500.0,
                    1536.0,
                    1536.5,
                    3000.0,
                    3000.0,
                    3000.0,
                    19999.5,
                    20000.0,
                )
                metadata = {
                    "ts": self.pick(None, self.time(), self.time()),
                    "light": self.pick("Red", "Red", "red", None),
                }
                rows.append(
                    {
                        "camera_id": camera_id,
                        "seq": seq,
                        "blob_idx": blob_idx,
                        "area": area,
                        **box,
                        **metadata,
                    }
                )
        return rows

    def message(self, index: int) -> dict:
        fields = {
            "camera_id": self.pick(None, 17, *CAMERA_IDS),
            "timestamp": self.pick(
                1741500000.25, 1741500000, -1e-7, "1741500000", "noon", True, [1], None
            ),
            "frame_data": self.choice(SNAPSHOTS),
            "light": self.pick("Red", "red", " ", "", True, None),
            "extra": {"camera_id": "nested"},
        }
        payload = json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.9}
        ).encode()
        return {
            "msg_key": self.pick(b"cam_01", None),
            "msg_value": (
                self.choice(MALFORMED_MESSAGES) if self.random() < 0.15 else payload
            ),
            "msg_partition": index % 2,
            "msg_offset": index // 2 * 3000,
            "arrived_at": self.time(),
        }
