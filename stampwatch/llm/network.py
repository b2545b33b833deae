"""A two-layer neural network for binary classification, calibrated with temperature scaling.

See Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks", 2017.
"""

from dataclasses import dataclass, replace

import numpy as np

from stampwatch.llm.training import log_loss, sigmoid, soft_targets

STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.001

# Standard deviation of the noise added to standardised inputs to avoid overfitting small datasets.
INPUT_NOISE = 0.5

TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.layers((features - self.centre) / self.scale)[1]

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss plus weight decay, in `parameters` order."""
        hidden, logits = self.layers(inputs)
        errors = (sigmoid(logits) - targets) / len(inputs)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + WEIGHT_DECAY * self.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        ]

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimises log loss on held-out examples.

        The temperature is unchanged unless both classes are present.
        """
        if labels.all() or not labels.any():
            return self
        logits = self.logits(features)
        targets = soft_targets(labels)
        best = min(
            TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, targets),
        )
        return replace(self, temperature=float(best))


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> Network:
    """Train a network by minimising log loss with Adam, using a fixed seed."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    network = Network(
        centre=features.mean(axis=0),
        scale=np.maximum(features.std(axis=0), 1e-3),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=rng.normal(0, hidden_units**-0.5, hidden_units),
        output_bias=np.zeros(1),
    )
    inputs = (features - network.centre) / network.scale
    moments = [np.zeros((2, *parameter.shape)) for parameter in network.parameters()]
    for step in range(1, STEPS + 1):
        batch_idx = rng.integers(len(inputs), size=BATCH_SIZE)
        noisy_inputs = inputs[batch_idx] + rng.normal(
            0, INPUT_NOISE, (BATCH_SIZE, num_features)
        )
        gradients = network.gradients(noisy_inputs, labels[batch_idx])
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            network.parameters(), gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
