from tabulus.__main__ import main
from tabulus.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    names = {line.split(":", 1)[0] for line in out.splitlines()}
    assert names == set(JOBS)
