import re
from pathlib import Path


def test_readme_examples_run(spark, sample_dir, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec("\n".join(examples), {"data_dir": sample_dir})
    assert "dwell_us" in capsys.readouterr().out
