"""The tactical model: scaling, distributed training, scoring, evaluation and reports."""
