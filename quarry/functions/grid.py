"""Grid-game expressions: moves of the nine actions, legal actions and state vectors.

Action ``a`` in 1..9 moves the player by dx = 1 - (a - 1) div 3 and
dy = (a - 1) mod 3 - 1, so action 5 stays put.  Positions are [x, y] arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIONS = list(range(1, 10))


def dx(a: Column) -> Column:
    return F.lit(1) - F.floor((a - 1) / 3).cast("int")


def dy(a: Column) -> Column:
    return F.pmod(a - 1, F.lit(3)) - 1


def target_cell(player: Column, a: Column) -> Column:
    return F.array(player[0] + dx(a), player[1] + dy(a))


def legal_actions(player: Column, walls: Column, width: int = 10, height: int = 10) -> Column:
    """Ascending actions whose target cell is on the field and not a wall."""
    def ok(a):
        x, y = player[0] + dx(a), player[1] + dy(a)
        on_field = (x >= 0) & (x < width) & (y >= 0) & (y < height)
        return on_field & ~F.array_contains(walls, F.array(x, y))
    return F.filter(F.sequence(F.lit(1), F.lit(9)), ok)


def action_from_move(player: Column, next_player: Column) -> Column:
    """The action whose move equals the displacement; 5 if it is not a single-cell move."""
    mx, my = next_player[0] - player[0], next_player[1] - player[1]
    single = (F.abs(mx) <= 1) & (F.abs(my) <= 1)
    return F.when(single, (F.lit(1) - mx) * 3 + my + 2).otherwise(F.lit(5))


def state_features(player: Column, monsters: Column, diamonds: Column, walls: Column) -> Column:
    """Player, monster, diamond and wall coordinates in stored order, then distance to each monster."""
    coords = F.concat(player, F.flatten(monsters), F.flatten(diamonds), F.flatten(walls))
    dist = F.transform(monsters, lambda m: F.hypot((player[0] - m[0]).cast("double"),
                                                   (player[1] - m[1]).cast("double")))
    return F.concat(F.transform(coords, lambda v: v.cast("double")), dist)


def nearest_monster_sq(cell: Column, monsters: Column) -> Column:
    """Smallest squared distance from ``cell`` to any monster."""
    return F.array_min(F.transform(monsters, lambda m: (cell[0] - m[0]) * (cell[0] - m[0])
                                   + (cell[1] - m[1]) * (cell[1] - m[1])))


def evasive_action(player: Column, monsters: Column, legal: Column) -> Column:
    """Legal action maximising the nearest-monster distance, smallest id on ties; 5 if none is above 0."""
    best = F.array_max(F.transform(legal, lambda a: F.struct(
        F.coalesce(nearest_monster_sq(target_cell(player, a), monsters), F.lit(0)).alias("d"),
        (-a).alias("neg_a"))))
    return F.when(F.coalesce(best["d"], F.lit(0)) > 0, -best["neg_a"]).otherwise(F.lit(5))


def greedy_action(q: Column, legal: Column) -> Column:
    """Legal action of highest value q[a - 1], smallest id on ties."""
    best = F.array_max(F.transform(legal, lambda a: F.struct(
        F.try_element_at(q, a).alias("q"), (-a).alias("neg_a"))))
    return -best["neg_a"]


def pick(legal: Column, u: Column) -> Column:
    """legal[floor(u * size(legal))], 0-based, for u in [0, 1)."""
    return F.try_element_at(legal, (F.floor(u * F.size(legal)) + 1).cast("int"))
