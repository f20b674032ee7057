"""Test spies that capture the arguments a job passes to one of its steps."""

import pytest

from hornwork.operators import body_join


class _CallIntercepted(Exception):
    pass


def capture_first_call(target, name: str, action) -> tuple:
    """Run ``action`` until it first calls ``target.name`` and return the positional arguments."""

    def intercept(*args, **kwargs):
        raise _CallIntercepted(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        _CallIntercepted
    ) as exc_info:
        patch.setattr(target, name, intercept)
        action()
    return exc_info.value.args


def capture_join_entity_type(action) -> str:
    """Return the entity data type in the first rule body join that ``action`` plans."""
    return dict(capture_first_call(body_join, "pairing_join", action)[0].dtypes)["via"]


def capture_calls(target, name: str, action) -> list[tuple]:
    """Run ``action`` in full and return the positional arguments of each ``target.name`` call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, name, spy)
        action()
    return calls
