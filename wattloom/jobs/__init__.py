"""Pipeline stages of a study. Each reads its input and writes results to an output directory."""
