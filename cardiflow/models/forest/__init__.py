"""Random forests of fully grown trees that stay distributed during training and inference.

A fully grown tree has about as many nodes as there are training rows. MLlib collects all nodes in
one JVM and rescans the data for every batch of nodes, which limits it to shallow trees. Here only
large nodes require a pass over the data:

1. Records with identical features are aggregated into weighted *points* (`points`).
2. A node with too many points for one task is split using class counts that Spark aggregates per
   tree, node and value (`tops`), in passes over the packed points (`blocks`).
3. Each smaller node is a *cell*: its points are shuffled to one task, which builds the subtree
   (`growing`).
4. The trees are stored as a table (`learner`), and rows are routed to them for scoring (`voting`).

Every tree has its own bootstrap sample and its own splits from the root. All random draws are
hashes of the seed, the tree and the point or node (`chance`), so the forest is deterministic
regardless of where a node is split.
"""

from cardiflow.models.forest.learner import (
    PartitionedForest,
    RandomForest,
    validate_forests,
)

__all__ = ["PartitionedForest", "RandomForest", "validate_forests"]
