"""End-to-end jobs that read an input directory and write results. Run them with `python -m wardlab`."""
