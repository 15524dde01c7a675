"""Generate small raw tables from edge-case values to cover combinations of ties, duplicates, nulls and unusual text.

All data, including the malformed CSV text, is synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.sources.schemas import SCHEMAS

INT_MAX = 2**31 - 1

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PLAYERS = [
    "ana",
    "ANA",
    " ana",
    "ana ",
    "ÁNA",
    *[f"p{index}" for index in range(24)],
    "\uff5e",
    "\U0001f600",
]
TEAMS = [
    "HUB",
    "HUB",
    "HUB",
    "AAA",
    "BBB",
    "CCC",
    "aaa",
    " ",
    "NA",
    "\uff5e",
    "\U0001f600",
]
YEARS = [1800, 2100, 2009, 2019, *[2020, 2021, 2022, 2023, 2024] * 2]
TEXTS = [None, "", " ", "NA", "a,b", 'say "hi"', "back\\", '\\"', "e\u0301", "é"]
TEXTS += ["#1", "two\nlines", "a\r\nb", "x" * 5000]
BLANK_VALUES = [
    None,
    "",
    " ",
    "\t",
    "\u00a0",
    "\u2003\u3000",
    "\n",
    "\u0085",
    "NA",
    "N/A",
    "None",
    "nan",
    "null",
]


class RandomRecordGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.06):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def ids(self):
        return {
            "playerid": self.mostly(PLAYERS, [None, ""]),
            "yearid": self.mostly(YEARS, [None, 1799, 2101, -1, INT_MAX]),
            "teamid": self.mostly(TEAMS, [None, ""]),
            "lgid": self.choice([None, "", "NA", "L"]),
        }

    def batting_line(self):
        counts = {
            name: self.mostly([0, 1], [None, -1], 0.2)
            for name in SCHEMAS["batting"].names[5:]
        }
        counts["ab"] = self.mostly([0, 8, 299, 300, 400, 2000], [None, -1])
        counts["h"] = self.mostly([0, 1, 57, 100], [None, -1, INT_MAX])
        counts["hr"] = self.mostly([0, 1, 5, 30], [None, -1])
        return {**self.ids(), "stint": self.choice([None, 1, 1, 2]), **counts}

    def with_twins(self, rows, row_factory):
        """Return the rows in random order, adding exact duplicates and near-duplicates with one field regenerated."""
        duplicates = []
        for row in self.choices(rows, k=len(rows) // 2):
            column = self.choice(list(row))
            duplicates.append(
                row if self.random() < 0.3 else {**row, column: row_factory()[column]}
            )
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def salary(self):
        return {
            **self.ids(),
            "salary": self.mostly(
                [1, 500_000, 500_000, 8_000_000, 2**40], [None, 0, -5], 0.2
            ),
        }

    def person(self):
        values_by_type = {
            "string": TEXTS,
            "int": [None, 1, 2],
            "date": [None, date(1871, 5, 4), date(2020, 2, 29)],
        }
        person = {
            field.name: self.choice(values_by_type[field.dataType.simpleString()])
            for field in SCHEMAS["people"]
        }
        external_ids = [None, None, "", *[f"id{index}" for index in range(60)]]
        return person | {
            "playerid": self.mostly(PLAYERS[::2] + ["coach"], [None, ""]),
            "birthyear": self.choice([None, 0, -INT_MAX, 1960, 1961, 1995, 2005, 2006]),
            "scoutid": self.choice(external_ids),
            "registryid": self.choice(external_ids),
        }

    def school(self):
        school = {name: self.choice(TEXTS) for name in SCHEMAS["schools"].names}
        return school | {
            "schoolid": self.mostly(["s1", "S1 ", "s2", "s,3"], [None, ""], 0.2)
        }

    def attendance(self):
        ids = self.ids()
        school_id = self.mostly(["s1", "S1", " s2", "\ts2", "s9"], [None, ""])
        return {
            "playerid": ids["playerid"],
            "schoolid": school_id,
            "yearid": ids["yearid"],
        }

    def feed(self, batting_rows):
        """Generate feed messages around the daylight saving time gap in the test session's time zone."""
        rows = self.sample(batting_rows, 120) + [
            self.batting_line() | {"yearid": 2025} for _ in range(40)
        ]
        rows += [
            rows[-1] | {"playerid": "busy", "teamid": "HUB", "ab": self.choice([1, 2])}
            for _ in range(80)
        ]
        messages = []
        for feed_id, row in enumerate(self.with_twins(rows, self.batting_line)):
            issued_at = datetime(2025, 3, 9) + timedelta(
                minutes=20 * self.randrange(15), days=self.choice([0, 0, 30])
            )
            delay = timedelta(
                hours=self.choice([-1, 0, 1, 1, 300]), microseconds=self.choice([0, 1])
            )
            messages.append(
                {
                    "feed_id": feed_id,
                    "issued_at": issued_at,
                    "received_at": issued_at + delay,
                    **row,
                }
            )
        return messages + self.choices(messages, k=60)

    def csv_text(self):
        numeric_edge_cases = [
            "007",
            "-0",
            "-0.0",
            "+5",
            "1e3",
            " 5",
            "5.",
            "\u0663",
            "0.5",
        ]
        numeric_edge_cases += ["0." + "9" * 25, "2100." + "0" * 24 + "1"]
        numeric_edge_cases += [
            str(INT_MAX),
            str(INT_MAX + 1),
            str(-INT_MAX - 1),
            str(2**63 - 1),
            str(2**63),
            "9" * 400,
            "-1",
        ]
        text_edge_cases = [
            "",
            '""',
            '"2020"',
            '"a,b"',
            '"say ""hi"""',
            '""""',
            "n/a",
            "2024-02-29",
            "2023-02-29",
            "a\u2028b",
        ]
        common_values = {
            "playerID": ["ana", "bo", "cy"],
            "yearID": ["2020", "2021", "1800"],
            "teamID": ["AAA", "BBB"],
        }
        common_values["debut"] = ["2020-01-31"]

        header = ["playerID", "yearID", "teamID", "lgID", "salary"]
        extra_columns = [
            "stint",
            "schoolID",
            "AB",
            "H",
            "HR",
            "debut",
            "salary",
            "SALARY",
            "",
        ]
        header += self.sample(extra_columns, self.randrange(4))
        header = self.sample(
            header, self.mostly([len(header)], range(1, len(header)), 0.25)
        )
        lines = [",".join(self.mostly([name], [f'"{name}"']) for name in header)]
        for _ in range(self.randrange(8)):
            fields = [
                self.mostly(
                    common_values.get(name, ["1", "70"]),
                    numeric_edge_cases + text_edge_cases,
                    0.12,
                )
                for name in [*header, "extra"]
            ]
            lines.append(
                self.mostly(
                    [",".join(fields[:-1])],
                    ["", " ", fields[0], ",".join(fields), lines[0]],
                    0.15,
                )
            )
        text = self.choice(["\n", "\r\n"]).join(lines) + self.choice(
            ["", "\n", "\r\n\n", "\r"]
        )
        return self.mostly([""], ["\ufeff", "\n", "\ufeff\r\n"], 0.3) + self.mostly(
            [text], [""]
        )

    def delivery(self, file_index):
        return {
            "file_path": f"drop/{file_index}.csv",
            "dataset": self.mostly(
                ["Salaries"],
                ["Batting", "People", "Schools", "CollegePlaying", "salaries"],
                0.5,
            ),
            "delivered_at": datetime(2025, self.choice([4, 5]), 1),
            "csv_text": self.csv_text(),
        }

    def billing_line(self):
        usage_date = date(2025, 4, 20) + timedelta(self.randrange(72))
        amount = self.mostly(
            ["0.01", "0.05", "1.00", "3.33"],
            [None, "0.00", "-80.00", "-0.07", "80.00", "80.01"],
            0.2,
        )
        usage_types = [
            "BoxUsage:a",
            "boxusage:a",
            "R-BoxUsage",
            "SpotUsage:a",
            "coldSTORAGE",
            'Requests, "put"',
            " ",
        ]
        return {
            "usage_date": self.mostly(
                [usage_date], [None, date(2024, 12, 31), date(2025, 1, 1)]
            ),
            "service": self.mostly(
                ["AmazonEC2", "AmazonS3", "EC2-Other"], ["amazons3", *BLANK_VALUES], 0.1
            ),
            "usage_type": self.mostly(usage_types, BLANK_VALUES),
            "amount": amount and Decimal(amount),
            "tag_app": self.mostly(
                ["web-app"],
                ["Web_App", "web\u00a0app", "wéb", "WÉB", "-", "none", *BLANK_VALUES],
                0.5,
            ),
            "tag_env": self.mostly(
                ["prod", "dev"], ["Prod", "dev ", "\u200b", "\x1f", *BLANK_VALUES], 0.3
            ),
            "tag_owner": self.mostly(
                ["ops", "\uff5e", "\U0001f600"], BLANK_VALUES, 0.5
            ),
            "tag_costcenter": self.mostly(["0100", "100", "200"], BLANK_VALUES, 0.4),
        }

    def stored_object(self, version_id):
        age = timedelta(self.choice([-100, -1, 0, 6, 7, 28, 29, 30, 31, 89, 90, 400]))
        object_keys = [
            "_SUCCESS",
            "_SUCCESS",
            "",
            "/",
            "a",
            "a/",
            "a//b",
            "/a/b",
            "é \U0001f600/x",
            "d/" * 40 + "f",
        ]
        return {
            "version_id": version_id,
            "bucket_name": self.choice(["hot", "hot", "Hot", ""]),
            "lake_zone": self.mostly(["landing", "curated"], ["Landing", "curated "]),
            "object_key": self.choice(object_keys),
            "created_at": self.choice(
                [datetime(2025, 7, 1), datetime(2025, 7, 1, 23, 59, 59, 999999)]
            )
            - age,
            "size_bytes": self.choice([None, 0, 1, 2**20 - 1, 2**20, 2**40]),
            "storage_class": self.choice(
                [None, "STANDARD", "STANDARD_IA", "DEEP_ARCHIVE", "standard", "EXPIRED"]
            ),
            "is_delete_marker": self.random() < 0.2,
        }


def generate_tables(seed=7):
    """Generate records for every raw table, keyed by table name."""
    generator = RandomRecordGenerator(seed)

    def generate_rows(row_factory, num_rows):
        return generator.with_twins(
            [row_factory() for _ in range(num_rows)], row_factory
        ) + [{}]

    batting_rows = generate_rows(generator.batting_line, 500)
    return {
        "batting": batting_rows,
        "salaries": generate_rows(generator.salary, 500),
        "people": generate_rows(generator.person, 30),
        "schools": generate_rows(generator.school, 10),
        "college_playing": generate_rows(generator.attendance, 60),
        "batting_feed": generator.feed(batting_rows[:-1]),
        "landing_files": [generator.delivery(file_index) for file_index in range(250)],
        "billing": generate_rows(generator.billing_line, 900),
        "storage_objects": [
            generator.stored_object(version_id)
            for version_id in generator.sample(range(10**6), 500)
        ],
    }
