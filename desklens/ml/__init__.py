"""Category and escalation models, from training examples to fitted MLlib pipelines."""
