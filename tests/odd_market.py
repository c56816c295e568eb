"""Generate a small synthetic market dataset covering a wide range of data quality issues.

All symbols, URLs, headlines and malformed response bodies are fake test data.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from math import inf, nan

from tests.support import key, weekdays

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "Ünï",
    "\U0001d538B",
    "\uff21B",
    'Q"T,1',
    "FLAT",
    "PENNY",
    "NOPRICE",
    "IDLE",
]
SYMBOLS = [*TICKERS[:10], "NEW", "UNWATCHED"]
STOCK_IDS = [index * 3 + 1 for index in range(len(TICKERS))]
# Orphaned foreign keys include IDs just above the highest stock ID, which new symbols would otherwise be assigned.
ORPHAN_IDS = [None, 2, *range(STOCK_IDS[-1] + 1, STOCK_IDS[-1] + 15)]

_ABSENT = object()
_BAD_KEYS = [None, 0, -20250101, 20250230, 20251301, 20250100, 2025011, 202501011]
_BAD_PRICES = [None, nan, inf, -inf, 0.0, -0.0, -3.5]
_BAD_DATES = [
    _ABSENT,
    None,
    "",
    "2025-02-30",
    "06/05/2025",
    "2025-06-05 10:00:00",
    " 2025-06-05",
    20250605,
    ["x"],
]
_BAD_AMOUNTS = [
    _ABSENT,
    None,
    "n/a",
    "1,25",
    "",
    True,
    {"usd": 1},
    "NaN",
    "Infinity",
    1e30,
]
_BAD_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"data":[{"url"',
    '{"data":[]} x',
    "{}",
    '{"data":7,"historical":7}',
]


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.days = weekdays(dt.date(2024, 11, 18), 165)
        self.fetches = [
            dt.datetime(2025, 6, 20, 9, 0, 0, 1) + dt.timedelta(hours=18 * n)
            for n in range(14)
        ]

    def mostly(self, default, edge_cases: list, rate: float = 0.06):
        return (
            self.random.choice(edge_cases) if self.random.random() < rate else default
        )

    def keyed(self, rows: list[tuple]) -> list[tuple]:
        """Duplicate 20% of the rows, shuffle the result and prepend non-contiguous surrogate keys."""
        rows = rows + self.random.sample(rows, len(rows) // 5)
        self.random.shuffle(rows)
        return [(index * 2 + 5, *row) for index, row in enumerate(rows)]

    def stock(self) -> int | None:
        return self.mostly(self.random.choice(STOCK_IDS[:-1]), ORPHAN_IDS, 0.15)

    def date_key(self, start: dt.date, within_days: int) -> int | None:
        return self.mostly(
            key(start + dt.timedelta(self.random.randrange(within_days))), _BAD_KEYS
        )

    def ohlc(self, close: float) -> list:
        return [
            self.mostly(price, _BAD_PRICES, 0.04)
            for price in (close, close, close * 1.25, close * 0.5)
        ]

    def stock_prices(self) -> list[tuple]:
        rows = [
            (STOCK_IDS[10], self.random.choice(_BAD_KEYS), *[price] * 4)
            for price in (None, nan, inf)
        ]
        for stock_id, ticker in zip(STOCK_IDS, TICKERS[:10]):
            close = 50.0
            for day in self.days[
                self.random.randrange(20) : -self.random.randrange(10, 40)
            ]:
                close = {
                    "FLAT": 0.1,
                    "PENNY": self.random.choice([0.03125, 0.0625]),
                }.get(ticker, close * self.random.lognormvariate(0, 0.06))
                if self.random.random() > 0.1:
                    rows.append(
                        (
                            self.mostly(stock_id, ORPHAN_IDS),
                            self.date_key(day, 1),
                            *self.ohlc(close),
                        )
                    )
                if self.random.random() < 0.05 and ticker != "FLAT":
                    rows.append((stock_id, key(day), *self.ohlc(close * 2)))
        return self.keyed(rows)

    def dividends(self) -> list[tuple]:
        amounts = [None, 0, -5, 25, 25, 40]
        start_dates = [
            dt.date(2019, 12, 25),
            dt.date(2022, 1, 1),
            dt.date(2024, 4, 20),
            dt.date(2025, 2, 1),
        ]
        rows = [
            (
                self.stock(),
                self.date_key(self.random.choice(start_dates), 40),
                self.random.choice(amounts),
            )
            for _ in range(200)
        ]
        return self.keyed(rows)

    def insider_transactions(self) -> list[tuple]:
        rows = []
        for _ in range(500):
            trade_date = self.random.choice(self.days) - dt.timedelta(10)
            price = self.mostly(self.random.randrange(9000), [None, 0, -1], 0.2)
            change = self.random.randint(-50, 90)
            date_keys = self.date_key(trade_date - dt.timedelta(1), 9), self.date_key(
                trade_date, 1
            )
            rows.append(
                (
                    self.stock(),
                    *date_keys,
                    price,
                    self.mostly(2**33, [None]),
                    self.mostly(change, [None, 0, 2**40]),
                )
            )
        return self.keyed(rows)

    def url(self) -> str:
        number = self.random.randrange(150)
        prefixes = [
            "https://www.One.example/",
            "http://one.example:80/",
            "x://WWW.www.Ü.example?",
            "https:///",
            "plain-",
        ]
        return f"{prefixes[number % 5]}{number}"

    def news(self) -> list[tuple]:
        titles = [None, "", "No Title", 'Two\nlines, "quoted"', "Gains", "Losses"]
        return self.keyed(
            [
                (
                    self.mostly(self.url(), [None, "", "://www."], 0.2),
                    self.random.choice(titles),
                )
                for _ in range(40)
            ]
        )

    def sentiments(self) -> list[tuple]:
        scores = [None, nan, inf, 0.0, 0.0, 0.5, 0.5, -0.25, -0.25, 1.0]
        return self.keyed(
            [
                (
                    self.mostly(self.random.randrange(110), [None]),
                    self.stock(),
                    self.random.choice(scores),
                )
                for _ in range(250)
            ]
        )

    def price_bars(self) -> list[tuple]:
        rows = []
        for symbol in SYMBOLS:
            for fetched_at in self.random.sample(self.fetches, 4):
                for day in self.days[26:34] + self.days[-30:]:
                    for _ in range(self.mostly(1, [0, 2, 3], 0.3)):
                        bar_time = dt.datetime.combine(
                            day,
                            self.mostly(dt.time(), [dt.time(23, 59, 59, 999_999)], 0.2),
                        )
                        prices = self.ohlc(self.random.choice([10.1, 10.1, 10.1, 11.0]))
                        rows.append(
                            (
                                symbol,
                                fetched_at,
                                self.mostly(bar_time, [None], 0.004),
                                *prices,
                                self.mostly(5, [None]),
                            )
                        )
        self.random.shuffle(rows)
        return rows

    def date_text(self):
        day = self.random.choice(self.days[:4])
        return self.mostly(
            self.random.choice([f"{day}", f"2025-{day.month - 9}-{day.day - 15}"]),
            _BAD_DATES,
            0.08,
        )

    def dividend(self) -> dict:
        amount = self.random.choice([0, 0.29, "0.205", 1, -0.295, 2.5e-1, 19.99])
        return {
            "date": self.date_text(),
            "dividend": self.mostly(amount, _BAD_AMOUNTS, 0.1),
            "a.b c": [1],
        }

    def filing(self) -> dict:
        bad_counts = [_ABSENT, None, "7", 1.5, 2.0, True, 2**70]
        return {
            "filingDate": self.date_text(),
            "transactionDate": self.date_text(),
            "transactionPrice": self.mostly(
                self.random.choice([19.99, "250", 0]), _BAD_AMOUNTS, 0.1
            ),
            "share": self.mostly(3_000_000_000, bad_counts, 0.3),
            "change": self.mostly(
                self.random.choice([-1000, 999, 20_000]), bad_counts, 0.3
            ),
        }

    def entity(self, symbol: str) -> dict | None:
        fields = {
            "symbol": self.mostly(
                self.mostly(symbol, [*SYMBOLS, "LONE"], 0.45), [_ABSENT, None, 5], 0.05
            ),
            "sentiment_score": self.mostly(
                self.random.randint(-8, 8) / 8, [_ABSENT, None, "0.5", 1, False], 0.08
            ),
        }
        return self.mostly(_drop_absent_fields(fields), [None, "x"], 0.02)

    def article(self, symbol: str) -> dict:
        published_at = f"{self.random.choice(self.days[-40:])}T23:30:00{self.random.choice(['', '.000000'])}Z"
        bad_timestamps = [
            _ABSENT,
            None,
            "last week",
            "2025-02-30T10:00:00Z",
            "2025-06-03T25:00:00Z",
            "2025-06-03",
            17,
        ]
        entities = [self.entity(symbol) for _ in range(self.random.randrange(4))]
        return {
            "url": self.mostly(self.url(), [_ABSENT, None, None, 404, ""], 0.15),
            "title": self.mostly(
                f"Story {self.random.randrange(1000)}",
                [_ABSENT, None, 12, "日本語\n"],
                0.15,
            ),
            "language": self.mostly("en", [_ABSENT, None, "de", "EN", 3], 0.2),
            "published_at": self.mostly(published_at, bad_timestamps, 0.15),
            "entities": self.mostly(
                entities, [_ABSENT, None, {"symbol": symbol}, "none"], 0.1
            ),
        }

    def responses(self, records_key: str, make_record, pages: int = 1) -> list[tuple]:
        rows = []
        for symbol in SYMBOLS:
            for fetched_at in self.random.sample(self.fetches, 5):
                for page in range(1, pages + 1):
                    for _ in range(self.mostly(1, [0, 2], 0.15)):
                        count = self.random.randrange(24 // (pages + 1))
                        records = [
                            self.mostly(
                                _drop_absent_fields(make_record(symbol)),
                                [None, 3, [], {}],
                                0.03,
                            )
                            for _ in range(count)
                        ]
                        body = json.dumps(
                            {records_key: records}, indent=self.mostly(None, [1], 0.2)
                        )
                        status = self.mostly(200, [None, 399, 400, 500], 0.12)
                        rows.append(
                            (
                                symbol,
                                fetched_at,
                                page,
                                status,
                                self.mostly(body, _BAD_BODIES, 0.1),
                            )
                        )
        return self.keyed(rows)


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all eleven tables, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    watchlist_symbols = [*SYMBOLS[:-1], "SILENT", "AAA", "NEW"]
    return {
        "watchlist": list(
            zip(
                generator.random.sample(range(-50, 2**40), len(watchlist_symbols)),
                watchlist_symbols,
            )
        ),
        "stocks": list(zip(STOCK_IDS, TICKERS)),
        "stock_prices": generator.stock_prices(),
        "dividends": generator.dividends(),
        "insider_transactions": generator.insider_transactions(),
        "news": generator.news(),
        "sentiments": generator.sentiments(),
        "price_bars": generator.price_bars(),
        "dividend_responses": generator.responses(
            "historical", lambda _: generator.dividend()
        ),
        "insider_responses": generator.responses("data", lambda _: generator.filing()),
        "news_responses": generator.responses("data", generator.article, pages=3),
    }
