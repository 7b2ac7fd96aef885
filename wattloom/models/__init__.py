"""Load forecasting and clustering: training examples, fitting, validation and model cards."""
