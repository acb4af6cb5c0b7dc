"""Search trees for bin packing: a tournament tree for first fit and an AVL tree for best fit."""

from dataclasses import dataclass, field


class TournamentTree:
    """Tracks free space per bin. Each internal node stores the maximum free space in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin's index and previous load."""
        free_space, node = self._room, 1
        if size > free_space[node]:
            raise ValueError(f"No bin has room for an item of size {size}")
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


@dataclass
class _Node:
    key: tuple
    children: list = field(default_factory=lambda: [None, None])
    height: int = 1


class AVLTree:
    """An AVL tree of tuples."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: tuple) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is no such key."""
        self._root, key = _pop_ceiling(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _Node(key)
    side = key > node.key
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _pop_ceiling(
    node: _Node | None, lower_bound: tuple
) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    below_bound = node.key < lower_bound
    node.children[below_bound], key = _pop_ceiling(
        node.children[below_bound], lower_bound
    )
    if key is None and not below_bound:
        key, (left, right) = node.key, node.children
        if right is None:
            return left, key
        node.children[1], node.key = _pop_ceiling(right, ())
    return _rebalance(node), key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _update_height(node: _Node) -> _Node:
    node.height = 1 + max(map(_height, node.children))
    return node


def _rotate(node: _Node, side: bool) -> _Node:
    """Rotate the child on ``side`` above its parent and return the new subtree root."""
    child = node.children[side]
    node.children[side] = child.children[not side]
    child.children[not side] = _update_height(node)
    return _update_height(child)


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    if abs(left_height - right_height) < 2:
        return _update_height(node)
    side = right_height > left_height
    child = node.children[side]
    if _height(child.children[not side]) > _height(child.children[side]):
        node.children[side] = _rotate(child, not side)
    return _rotate(node, side)
