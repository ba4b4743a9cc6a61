import os
import subprocess
import sys


def test_cli_runs_a_job(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    out = tmp_path / "out"
    proc = subprocess.run([sys.executable, "-m", "kinship", "duplicate_identifier_masters", small_dir, "--out", str(out)],
                          cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())
