"""Sessions at the root of blocking trees: how many others wait for them, and over how long a chain.

Sessions wait for objects and objects are held by sessions, so one snapshot's graph has no more
edges than locks; pairs of waiters and holders are never listed.
"""

from __future__ import annotations

from collections import Counter, defaultdict


def best_flow(kinds: list[tuple], end: object, goal: int) -> tuple[int, list[set]]:
    """The greatest reward of one chain to ``end`` together with any circles, and what each circle apart from it touches.

    A kind is (objects held, objects waited for, number of sessions, reward of each).  ``goal`` is the
    reward of reaching the end.  The flow grows along circles that add to the reward until none is left.
    """
    arcs, leaving = [], defaultdict(list)  # an arc and its way back are neighbours: [from, to, room, reward]

    def connect(a: object, b: object, room: int, reward: int = 0) -> None:
        for arc in ([a, b, room, reward], [b, a, 0, -reward]):
            leaving[arc[0]].append(len(arcs))
            arcs.append(arc)

    connect(("end",), ("start",), 1, goal)
    connect(end, ("end",), 1)
    for i, (held, wanted, count, reward) in enumerate(kinds):
        connect(("start",), ("in", i), 1)
        connect(("in", i), ("out", i), count, reward)
        for thing in held:
            connect(thing, ("in", i), count)
        for thing in wanted:
            connect(("out", i), thing, count)
    total = 0
    while circle := rewarding_circle(arcs, leaving):
        room = min(arcs[a][2] for a in circle)
        for a in circle:
            arcs[a][2] -= room
            arcs[a ^ 1][2] += room
            total += room * arcs[a][3]
    links = defaultdict(list)
    for (a, b, _, _), back in zip(arcs[::2], arcs[1::2], strict=True):
        if back[2]:
            links[a].append(b)
            links[b].append(a)
    parts, seen = [], set()
    for node in [("start",), *links]:
        if node not in seen:
            part, todo = {node}, [node]
            while todo:
                new = set(links[todo.pop()]) - part
                part |= new
                todo += new
            seen |= part
            parts.append(part)
    return total, parts[1:]


def rewarding_circle(arcs: list[list], leaving: dict) -> list[int]:
    """Arcs with room that form a circle of positive reward, or nothing if there is none."""
    best, came = dict.fromkeys(leaving, 0), {}
    active = list(leaving)
    while active:
        changed = {}
        for node in active:
            for a in leaving[node]:
                _, to, room, reward = arcs[a]
                if room and best[node] + reward > best[to]:
                    best[to], came[to] = best[node] + reward, a
                    changed[to] = None
        active, checked = list(changed), {}
        for node in active:  # a circle among the best ways so far is one that pays
            at = node
            while at in came and at not in checked:
                checked[at] = node
                at = arcs[came[at]][0]
            if at in came and checked[at] == node:
                circle, stop = [came[at]], at
                while arcs[circle[-1]][0] != stop:
                    circle.append(came[arcs[circle[-1]][0]])
                return circle
    return []


def longest_chain(kinds: list[tuple], end: object) -> int:
    """Sessions in the longest chain, none twice, whose last one waits for ``end``.

    A flow that leaves no circle apart from its chain can be walked in one go, as sessions that wait for
    one object can swap whom they wait for.  Otherwise the chain either keeps away from the circle's
    objects, or some session leads into them: each case is tried while it can still beat the best chain.
    """
    goal = 1 + sum(count for _, _, count, _ in kinds)
    best, cases = 0, [(kinds, 1)]
    while cases:
        kinds, forced = cases.pop()
        total, apart = best_flow(kinds, end, goal)
        if total <= best + forced * goal:
            continue
        if not apart:
            best = total - forced * goal
            continue
        circle = apart[0]
        for i, (held, wanted, count, reward) in enumerate(kinds):
            if wanted & circle:  # a session with a reward over 1 was made to lead somewhere before
                rest = [(held, wanted, count - 1, reward)] if count > 1 else []
                leads = (held - circle, wanted & circle, 1, 1 + goal)
                cases.append((kinds[:i] + rest + kinds[i + 1:] + [leads], forced + (reward == 1)))
        away = [(held - circle, wanted - circle, count, reward) for held, wanted, count, reward in kinds]
        cases.append(([kind for kind in away if kind[1]], forced))
    return best


def roots(pids: list[int], objects: list[int], granted: list[bool]) -> list[tuple[int, int, int]]:
    """Each root among one snapshot's locks, with the sessions that it holds up and its longest chain."""
    waits, holds = defaultdict(set), defaultdict(set)
    for pid, thing, held in zip(pids, objects, granted, strict=True):
        (holds if held else waits)[pid].add(thing)
    # Nobody waits for themselves: an object counts only if another session is on its other side.
    holders = Counter(thing for things in holds.values() for thing in things)
    waits = {pid: {x for x in things if holders[x] > (x in holds.get(pid, ()))} for pid, things in waits.items()}
    waits = {pid: frozenset(things) for pid, things in waits.items() if things}
    waiters = Counter(thing for things in waits.values() for thing in things)
    holds = {pid: frozenset(x for x in things if waiters[x] > (x in waits.get(pid, ()))) for pid, things in holds.items()}

    kinds = Counter((holds.get(pid, frozenset()), things) for pid, things in waits.items())
    above = {thing: {kind for kind in kinds if thing in kind[1]} for thing in waiters}  # kinds of sessions that get to an object
    grown = True
    while grown:
        grown = False
        for found in above.values():
            new = set().union(*(above[x] for x in {x for held, _ in found for x in held})) - found
            found |= new
            grown = grown or bool(new)

    chains, sizes = {}, {}
    result = []
    for pid, things in holds.items():
        if things and pid not in waits:
            if things not in sizes:
                sizes[things] = sum(kinds[kind] for kind in set().union(*(above[x] for x in things)))
            for x in things - chains.keys():
                useful = {x}.union(*(held for held, _ in above[x]))
                chains[x] = longest_chain([(held, wanted & useful, kinds[held, wanted], 1) for held, wanted in above[x]], x)
            result.append((pid, sizes[things], max(chains[x] for x in things)))
    return result
