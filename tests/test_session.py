"""The shared work folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgerforge.session import ensure_checkpoint_dir


def session(master, configured=None):
    chosen = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: chosen[-1] if chosen else None, setCheckpointDir=chosen.append)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: configured))


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(ValueError):
        ensure_checkpoint_dir(session("spark://host:7077"))
    assert ensure_checkpoint_dir(session("spark://host:7077", "/shared")) == "/shared"


def test_a_local_session_gets_its_own_folder():
    assert ensure_checkpoint_dir(session("local[2]"))
