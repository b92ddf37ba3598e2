import pytest
from drawhouse.plans.catalog import select_tables
from drawhouse.sources.tables import read_table


def test_tables_are_selected_by_layer_group_or_name():
    assert len(select_tables()) == 19
    assert len(select_tables(["bronze", "fact", "dim_date"])) == 9
    with pytest.raises(ValueError, match="platinum"):
        select_tables(["gold", "platinum"])
