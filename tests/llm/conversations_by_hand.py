"""Conversation repair and prefix trie by plain search, to compare with."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from hashlib import sha256

WORD = r"[^\x20\x09-\x0D]"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_repair(turns):
    """Repairs in order of (cost, audit) until one fits: (cost, audit, repaired turns).

    ``turns`` are (role, text, must go, truncated).
    """
    heap, reached, best = [(0, "", 0, "", ())], {}, None
    while heap:
        cost, audit, i, last, said = heapq.heappop(heap)
        if best and (cost, audit) >= best[:2]:
            return best
        if i == len(turns) and last in ("", "a"):
            best = (cost, audit, said)
            continue
        if reached.setdefault((i, last), cost) < cost:
            continue
        for now in FOLLOWS[last]:
            name = {"u": "user", "a": "assistant"}.get(now)
            if name:
                heapq.heappush(heap, (cost + 2, audit + "I", i, now, said + ((name, ""),)))
            if i < len(turns) and not turns[i][2]:
                role, text, _, cut = turns[i]
                if role[:1] == now:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, now, said + ((role, text),)))
                elif name:
                    heapq.heappush(heap, (cost + cut + 2, audit + "R", i + 1, now, said + ((name, text),)))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, said))
    return best


def repair_by_hand(turns):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and repaired turns of one conversation of (turn, role, text)."""
    judged, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        marks = re.findall(WORD, text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, fault in ("blank", "duplicate"), int(fault == "truncated")))
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    return gaps, *counts.values(), illegal, *cheapest_repair(judged)


def trie_by_hand(conversations):
    """Trie rows of conversations given as {id: ((role, text), ...)}, by grouping all their prefixes."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(list)
    for c, path in conversations.items():
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(re.findall(WORD + "+", q[-1][1])) for q in below if q)
        yield (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in below), saved,
               sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
