"""End-to-end jobs that chain operators and models and write results to an output directory."""
