from tests.conftest import odd_dir, sf_dir, spark
