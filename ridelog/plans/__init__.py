"""Multi-step jobs over the whole store: setup, the nightly close and log replay."""
