"""The five end-to-end jobs. Each `run` reads one input path and writes named CSV folders under an output folder."""
