"""Key-move chains: who follows whom when keys are renamed one after another.

Renames arrive as (old, new) moves in a total order.  A move *continues* the
move that last brought a row to its old key, when no other move left that
key in between; moves that continue nothing start a chain.  Chains are
followed to their end by pointer doubling: each round every node jumps to
the node its successor points to, so a chain of length L resolves in
log2(L) rounds of one self-join each, with state checkpointed between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxyard.operators.relational import last_before


def key_events(moves: DataFrame, group: Sequence[str], order: Sequence[str], node: str,
               old: str = "old_key", new: str = "new_key") -> DataFrame:
    """(group, key, order, kind, node): kind 0 leaves ``old``, kind 1 arrives at ``new``."""
    cols = list(dict.fromkeys([*group, *order, node]))
    leave = moves.select(*cols, F.col(old).alias("key"), F.lit(0).alias("kind"))
    arrive = moves.select(*cols, F.col(new).alias("key"), F.lit(1).alias("kind"))
    return leave.unionByName(arrive)


def predecessors(moves: DataFrame, group: Sequence[str], order: Sequence[str], node: str,
                 old: str = "old_key", new: str = "new_key") -> DataFrame:
    """(node, pred): the move whose arrival at this move's old key came just before it.

    The previous event at a key comes from a range-partitioned scan, so a key
    touched by very many moves is spread over many tasks.
    """
    ev = key_events(moves, group, order, node, old, new)
    ev = last_before(ev, [*group, "key"], [*order, "kind"], F.struct(F.col("kind").alias("k"), F.col(node).alias("n")), "_prev")
    leaving = ev.where(F.col("kind") == 0)
    return leaving.select(node, F.when(F.col("_prev.k") == 1, F.col("_prev.n")).alias("pred"))


def follow_to_end(links: DataFrame, node: str, nxt: str) -> DataFrame:
    """(node, end, steps): the last node reached from each node by following ``nxt``.

    ``links`` has one row per node with its successor (NULL at a chain end).
    Successors must form chains (no node has two predecessors, no cycles).
    """
    state = links.select(F.col(node).alias("n"), F.coalesce(F.col(nxt), F.col(node)).alias("p"),
                         F.when(F.col(nxt).isNotNull(), 1).otherwise(0).alias("d")).checkpoint(eager=True)
    while True:
        hop = state.alias("a").join(state.alias("b"), F.col("a.p") == F.col("b.n"))
        if hop.where(F.col("b.d") > 0).isEmpty():
            break
        state = hop.select(F.col("a.n").alias("n"), F.col("b.p").alias("p"),
                           (F.col("a.d") + F.col("b.d")).alias("d")).checkpoint(eager=True)
    return state.select(F.col("n").alias(node), F.col("p").alias("end"), F.col("d").alias("steps"))


def next_moves(moves: DataFrame, group: Sequence[str], at: str, old: str = "old_key", new: str = "new_key") -> DataFrame:
    """(at, nxt): the first later move away from the key that each move arrives at, NULL if there is none.

    ``at`` is a number that orders the moves and names them.  Read backwards, that move is the last one that
    left the key before the arrival, so the scan for previous rows finds it.
    """
    cols = [*group, F.col(at), (-F.col(at)).alias("_back")]
    ev = (moves.select(*cols, F.col(new).alias("key"), F.lit(0).alias("kind"))
          .unionByName(moves.select(*cols, F.col(old).alias("key"), F.lit(1).alias("kind"))))
    ev = last_before(ev, [*group, "key"], ["_back", "kind"], F.when(F.col("kind") == 1, F.col(at)), "nxt")
    return ev.where(F.col("kind") == 0).select(at, "nxt")


def max_upstream(links: DataFrame, node: str, nxt: str, values: DataFrame, value: str) -> DataFrame:
    """(node, value): the greatest value among all nodes whose chain runs through each node, itself excluded.

    Chains may merge but not split.  Reach doubles in each round, as in :func:`follow_to_end`.
    """
    state = (links.select(F.col(node).alias("n"), F.col(nxt).alias("p")).join(
        values.select(F.col(node).alias("n"), F.col(value).alias("v")), "n", "left")).checkpoint(eager=True)
    while not state.where("p is not null").isEmpty():
        from_below = state.where("p is not null").groupBy(F.col("p").alias("n")).agg(F.max("v").alias("_v"))
        jump = state.select(F.col("n").alias("p"), F.col("p").alias("_p"))
        far = state.where("p is not null").join(jump, "p").select("n", "_p")
        state = (state.join(from_below, "n", "left").join(far, "n", "left")
                 .select("n", F.col("_p").alias("p"), F.greatest("v", "_v").alias("v"))).checkpoint(eager=True)
    before = links.where(F.col(nxt).isNotNull()).select(F.col(node).alias("n"), F.col(nxt).alias(node))
    return before.join(state, "n").groupBy(node).agg(F.max("v").alias(value))


def chain_starts(moves: DataFrame, links: DataFrame, group: Sequence[str], at: str, old: str = "old_key") -> DataFrame:
    """(group, old, at) of the moves that start to track their old key, as no tracked key stands there.

    A start ends the former chain of the same key, which may leave the key where that chain stood without
    any tracked one, and so turn a later move into a start.  Moves that nothing precedes are starts; from
    these, the others are found anew until none is added or dropped.  Each round settles at least one more
    link of such restarts, and few keys restart because of another restart.
    """
    keys = [*group, old]
    moves = moves.select(*keys, at)
    reached = links.where("nxt is not null").select(F.col("nxt").alias(at)).distinct()
    starts = moves.join(reached, at, "left_anti").checkpoint(eager=True)
    while True:
        ends = last_before(starts.withColumn("_back", -F.col(at)), keys, ["_back"], at, "_end")
        ends = ends.select(at, F.coalesce("_end", F.lit(2**63 - 1)).alias("_end"))
        alive = max_upstream(links, at, "nxt", ends, "_end").where(F.col("_end") >= F.col(at))
        found = moves.join(alive, at, "left_anti").checkpoint(eager=True)
        changed = found.select(at).exceptAll(starts.select(at)).union(starts.select(at).exceptAll(found.select(at)))
        if changed.isEmpty():
            return found
        starts = found


def decide_moves(moves: DataFrame, present: DataFrame, group: Sequence[str], order: Sequence[str],
                 node: str, ok_col: str, old: str = "old_key", new: str = "new_key",
                 self_ok: bool = False) -> DataFrame:
    """(node, accepted): replay key moves in order against the set of current keys.

    A move is accepted when it passes its own checks (``ok_col``), its old key
    is current and its new key is not (with ``self_ok`` a move onto its own
    key is allowed).  A move is decided once every earlier move touching
    either of its keys is decided; each round decides all such moves at once
    (they share no key), flips the touched keys, and checkpoints the
    remaining moves and the key states.  A round also refuses every move that
    can't succeed whatever becomes of the others: nothing can bring its old key
    back, or clear its new key, before it.  So any number of moves that fail on
    one key costs one round.
    """
    keys = group
    touched = key_events(moves, group, order, node, old, new).select(*keys, "key").distinct()
    state = (touched.join(present.select(*keys, "key").distinct().withColumn("present", F.lit(True)),
                      [*keys, "key"], "left")
             .select(*keys, "key", F.coalesce("present", F.lit(False)).alias("present"))).checkpoint(eager=True)
    base = list(dict.fromkeys([*group, *order, node, old, new]))
    # A move failing its own checks changes no key, so it is refused at once
    # and never waits for, or holds up, another move.
    live = F.coalesce(F.col(ok_col), F.lit(False)) & F.col(old).isNotNull() & F.col(new).isNotNull()
    decided: list[DataFrame] = [moves.where(~live).select(node, F.lit(False).alias("accepted"))]
    undecided = moves.where(live).select(*base, ok_col).checkpoint(eager=True)
    while not undecided.isEmpty():
        ev = key_events(undecided, group, order, node, old, new)
        packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(node).alias("_node"))
        kind = F.col("kind")
        first = ev.groupBy(*keys, "key").agg(F.min(packed).alias("first"), F.min(F.when(kind == 0, packed)).alias("leave"),
                                             F.min(F.when(kind == 1, packed)).alias("arrive"))
        known = first.join(state, [*keys, "key"], "left")
        lead = undecided
        for side, col in (("_o", old), ("_n", new)):
            lead = lead.join(known.select(*keys, F.col("key").alias(col), F.struct("first", "leave", "arrive", "present").alias(side)),
                             [*keys, col], "left")
        own = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(node).alias("_node"))
        stays = F.lit(self_ok) & (F.col(old) == F.col(new))
        gone = ~F.col("_o.present") & ~F.coalesce(F.col("_o.arrive") < own, F.lit(False))
        taken = F.col("_n.present") & ~F.coalesce(F.col("_n.leave") < own, F.lit(False)) & ~stays
        turn = (F.col("_o.first._node") == F.col(node)) & (F.col("_n.first._node") == F.col(node))
        fits = F.col("_o.present") & (~F.col("_n.present") | stays)
        ready = (lead.withColumn("accepted", turn & fits).where(turn | gone | taken)
                 .select(*base, "accepted").checkpoint(eager=True))
        if ready.isEmpty():
            raise RuntimeError("no move could be decided; order values must be unique")
        decided.append(ready.select(node, "accepted"))
        won = ready.where("accepted")
        flips = (won.select(*keys, F.col(old).alias("key"), F.lit(False).alias("_to"))
                 .unionByName(won.select(*keys, F.col(new).alias("key"), F.lit(True).alias("_to"))))
        flips = flips.groupBy(*keys, "key").agg(F.max("_to").alias("_to"))
        state = (state.join(flips, [*keys, "key"], "left")
                 .select(*keys, "key", F.coalesce("_to", "present").alias("present"))).checkpoint(eager=True)
        undecided = undecided.join(ready.select(node), node, "left_anti").checkpoint(eager=True)
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    return out
