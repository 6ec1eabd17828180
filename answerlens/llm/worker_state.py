"""Objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

HOLDER = "answerlens_worker_state"


def lasting(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that this worker made for ``key``, made now if there is none.

    Meant for tokenizers and their word tables, which take a while to fill and are
    the same for every task.  Only one object is kept, so a worker that goes on
    with other data doesn't pile them up.  Functions sent along with a job have no
    module to keep state in; a module of its own holds it.
    """
    holder = sys.modules.setdefault(HOLDER, types.ModuleType(HOLDER))
    if getattr(holder, "key", None) != key:
        holder.key, holder.value = key, make()
    return holder.value
