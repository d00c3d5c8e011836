"""Pure-Python reference implementation of conversation repair, processing one conversation at a time."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

NON_WHITESPACE = re.compile(r"[^\x20\x09-\x0d]")


def reference_summaries(rows):
    """Return the expected summary of each conversation from `(conv_id, turn, role, text)` rows."""
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            by_conversation[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: reference_summary(turns) for conv_id, turns in by_conversation.items()
    }


def reference_summary(turns):
    turns = sorted(turns, key=lambda row: (row[0] is not None, row))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    messages = [row[1:] for row in turns]
    faults = [detect_fault(row, messages[:index]) for index, row in enumerate(messages)]
    bad_transitions = sum(
        prev[:1] + curr[:1] not in ("su", "ua", "au")
        for (prev, _), (curr, _) in pairwise(messages)
    )
    cost, audit, repaired = find_min_cost_edits(messages, faults)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        bad_transitions,
        cost,
        audit,
        digest,
    )


def detect_fault(row, previous_rows):
    non_whitespace_chars = NON_WHITESPACE.findall(row[1])
    if not non_whitespace_chars:
        return "blank"
    if row in previous_rows:
        return "duplicate"
    return None if non_whitespace_chars[-1] in ".!?" else "truncated"


def find_min_cost_edits(rows, faults):
    """Find the cheapest complete, valid edit script by uniform-cost search, breaking ties by audit string."""
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (index, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((index, initials[-1:]))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            edits.append((4, "D", 1, []))
        if index < len(rows) and faults[index] in (None, "truncated"):
            penalty = 3 if faults[index] else 0
            edits.append((penalty, "K", 1, [rows[index]]))
            edits += [
                (3 + penalty, "R", 1, [(role, rows[index][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, opcode, n_consumed, emitted_turns in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + opcode,
                    index + n_consumed,
                    (*repaired, *emitted_turns),
                ),
            )
