"""Brute-force reference implementations of the jobs whose results can't be expressed in SQL."""

import csv
import io
import re
from collections import Counter
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import numpy as np


def replay(
    trades: Iterable[tuple], requests: Iterable[tuple], lowest_price: float = 0
) -> list[tuple]:
    """Apply requests sequentially and return each trade's id, price, quantity and applied transfer count."""
    balances = {trade[0]: {"price": trade[3], "quantity": trade[4]} for trade in trades}
    applied_counts = Counter()
    for _, asset, source, target, amount, _ in sorted(requests):
        if asset not in ("price", "quantity") or amount is None:
            continue
        staged = {
            key: dict(balances[key]) for key in (source, target) if key in balances
        }
        legs = ((source, -amount), (target, amount))
        legs_valid = all(
            _adjust_balance(staged[key], asset, delta)
            and staged[key]["price"] >= lowest_price
            for key, delta in legs
            if key in staged
        )
        if legs_valid and not (source in staged and staged[source][asset] < amount):
            balances |= staged
            applied_counts.update(staged.keys())
    return [
        (key, trade["price"], trade["quantity"], applied_counts[key])
        for key, trade in balances.items()
    ]


def replay_guarded_transfers(
    trades: Iterable[tuple], requests: Iterable[tuple], guard: str
) -> list[tuple]:
    """Return the guard, request id, outcome and final source and target balances for each replayed request."""
    asset = "quantity" if guard == "stepwise" else "price"
    balances = {trade[0]: {"price": trade[3], "quantity": trade[4]} for trade in trades}
    outcomes = []
    for request_id, _, source, target, amount, credit in sorted(
        row for row in requests if row[1] == asset
    ):
        staged = {
            key: dict(balances[key]) for key in (source, target) if key in balances
        }
        credit = amount if credit is None or guard in ("floor", "stepwise") else credit
        outcome = _apply_guarded_transfer(
            guard, asset, staged.get(source), staged.get(target), amount, credit
        )
        balances |= staged if outcome == "applied" else {}
        outcomes.append((request_id, outcome, source, target))
    final_balances = {key: float(trade[asset]) for key, trade in balances.items()}
    return [
        (
            guard,
            request_id,
            outcome,
            final_balances.get(source),
            final_balances.get(target),
        )
        for request_id, outcome, source, target in outcomes
    ]


def _apply_guarded_transfer(
    guard: str,
    asset: str,
    source: dict | None,
    target: dict | None,
    amount: Decimal | None,
    credit: Decimal,
) -> str:
    if guard == "stepwise":
        if amount is None or (
            source
            and not (
                _adjust_balance(source, asset, -amount) and source[asset] >= amount
            )
        ):
            return "source_failed"
        return (
            "applied"
            if target
            and _adjust_balance(target, asset, credit)
            and target[asset] >= amount
            else "target_failed"
        )
    if amount is None:
        return "invalid"
    if guard == "precheck" and source and source[asset] < amount:
        return "insufficient"
    debit_valid = not source or _adjust_balance(source, asset, -amount)
    if guard == "floor" and source and source[asset] < 0:
        return "insufficient"
    if not (debit_valid and (not target or _adjust_balance(target, asset, credit))):
        return "invalid"
    return (
        "insufficient"
        if guard == "unequal" and source and source[asset] < amount
        else "applied"
    )


def _adjust_balance(trade: dict, asset: str, amount: Decimal) -> bool:
    if asset == "price":
        trade["price"] = float(np.float32(trade["price"] + float(amount)))
    else:
        trade["quantity"] = int((trade["quantity"] + amount).quantize(1, ROUND_HALF_UP))
    return trade["price"] > trade["quantity"] > 0 and trade["quantity"] < 2**31


def assign_waves(requests: Iterable[tuple]) -> list[tuple]:
    """Return each request's id and wave by checking it for conflicts with every earlier request."""
    scheduled = []
    for request_id, _, source, target, *_ in sorted(requests):
        trade_ids = {source, target} - {None}
        wave = 1 + max(
            (wave for _, wave, other_ids in scheduled if trade_ids & other_ids),
            default=0,
        )
        scheduled.append((request_id, wave, trade_ids))
    return [(request_id, wave) for request_id, wave, _ in scheduled]


def find_connected_components(edges: Iterable[Iterable]) -> list[set]:
    """Find connected components by merging overlapping sets until all are disjoint."""
    components: list[set] = []
    for edge in map(set, edges):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    return components


def identity_groups(accounts: Iterable[tuple]) -> list[tuple]:
    """Return each account's id, group id and group size, given (id, email, phone) rows."""
    edges = []
    for account_id, email, phone in accounts:
        email_keys = [email.strip(" ").lower()] if "@" in (email or "") else []
        phone_keys = (
            [phone] if re.fullmatch("[0-9]+", phone or "") and int(phone) else []
        )
        if account_id is not None:
            edges.append([account_id, *email_keys, *phone_keys])
    groups = [
        [node for node in component if isinstance(node, int)]
        for component in find_connected_components(edges)
    ]
    return [
        (account_id, min(group), len(group)) for group in groups for account_id in group
    ]


class StagedRecord(NamedTuple):
    """A record from a staged trade file."""

    file_name: str
    record_no: int
    load_id: int
    fields: list[str]

    @property
    def reason(self) -> str | None:
        """The rejection reason, or None if the record is valid."""
        if len(self.fields) != 5:
            return "field_count"
        if not re.fullmatch(r"([+-]?[0-9]+(\.[0-9]+)?)?", self.fields[2]):
            return "price"
        if (
            not re.fullmatch("([+-]?[0-9]+)?", self.fields[3])
            or not -(2**63) <= int(self.fields[3] or 0) < 2**63
        ):
            return "quantity"
        return None

    @property
    def values(self) -> tuple:
        """The typed field values of a valid record."""
        converters = (str, str, float, int, str)
        return tuple(
            convert(text) if text else None
            for convert, text in zip(converters, self.fields, strict=True)
        )


def parse_staged_records(files: Iterable[tuple]) -> list[StagedRecord]:
    """Parse (file name, load id, text) tuples into records using Python's CSV reader."""
    records = []
    for name, load_id, text in files:
        rows = filter(
            None, csv.reader(io.StringIO((text or "").partition("\n")[2], newline=""))
        )
        records += [
            StagedRecord(name, record_no, load_id, fields)
            for record_no, fields in enumerate(rows, start=1)
        ]
    return records


def get_loadable_records(files: Iterable[tuple], group_by: str) -> list[StagedRecord]:
    """Return records from the loads or files with no invalid records, grouped by the ``group_by`` field."""
    records = parse_staged_records(files)
    failed_groups = {getattr(record, group_by) for record in records if record.reason}
    return [
        record for record in records if getattr(record, group_by) not in failed_groups
    ]
