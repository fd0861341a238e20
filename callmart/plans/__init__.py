"""Multi-step pipelines that read from an input folder and publish tables and models to an output folder."""
