"""The command line resolves job names to library functions."""

import pytest

from staffwise.__main__ import _job
from staffwise.plans import models, reports


def test_job_names_resolve():
    assert _job("attrition_by_department") is reports.attrition_by_department
    assert _job("roc_auc") is models.roc_auc


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        _job("no_such_job")
