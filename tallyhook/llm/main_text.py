"""The main text of web pages by a recurrent labeller of text blocks.

A bidirectional LSTM reads a page's blocks forwards and backwards and decides for
each, with the whole page in view, whether it is main text.  It is trained on
invented pages, whose parts carry the names that site builders use.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.llm.page_blocks import SIZE, Features, made_up_page, page_blocks
from tallyhook.sources.tables import read_table

HIDDEN_UNITS = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence (second axis) backwards, its padding left at the end."""
    steps = np.arange(x.shape[0])[:, None]
    at = np.where(steps < lengths, lengths - 1 - steps, steps)
    return np.take_along_axis(x, at[:, :, None], 0)


class BlockLabeller:
    """A bidirectional LSTM with one output a block; arrays are steps x pages x features."""

    def __init__(self, seed: int = 3):
        random, h = np.random.default_rng(seed), HIDDEN_UNITS
        self.weights = {}
        for way in "fb":
            self.weights |= {f"x{way}": random.normal(0, 0.1, (SIZE, 4 * h)), f"h{way}": random.normal(0, 0.2, (h, 4 * h)),
                             f"c{way}": np.repeat([0.0, 1.0, 0.0, 0.0], h)}
        self.weights |= {"o": random.normal(0, 0.2, (2 * h, 1)), "ob": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        h, w = HIDDEN_UNITS, self.weights
        given = x @ w[f"x{way}"] + w[f"c{way}"]
        state, cell, out, trace = np.zeros((x.shape[1], h), np.float32), np.zeros((x.shape[1], h), np.float32), [], []
        for step in given:
            gates = step + state @ w[f"h{way}"]
            i, f, o, g = _sigmoid(gates[:, :h]), _sigmoid(gates[:, h:2 * h]), _sigmoid(gates[:, 2 * h:3 * h]), np.tanh(gates[:, 3 * h:])
            before, state_before = cell, state
            cell = f * cell + i * g
            state = o * np.tanh(cell)
            out.append(state)
            trace.append((i, f, o, g, before, cell, state_before))
        return np.array(out), trace

    def _back(self, x: np.ndarray, slope: np.ndarray, trace: list, way: str) -> dict[str, np.ndarray]:
        later, cell_later, gates = 0, 0, np.zeros((*x.shape[:2], 4 * HIDDEN_UNITS), np.float32)
        recurrent = np.zeros_like(self.weights[f"h{way}"])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, cell, state_before = trace[t]
            d, bent = slope[t] + later, np.tanh(cell)
            dc = d * o * (1 - bent**2) + cell_later
            gates[t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), d * bent * o * (1 - o), dc * i * (1 - g**2)])
            recurrent += state_before.T @ gates[t]
            later, cell_later = gates[t] @ self.weights[f"h{way}"].T, dc * f
        flat = gates.reshape(-1, gates.shape[2])
        return {f"x{way}": x.reshape(-1, SIZE).T @ flat, f"h{way}": recurrent, f"c{way}": flat.sum(0)}

    def _forward(self, x: np.ndarray, lengths: np.ndarray):
        ahead, trace = self._run(x, "f")
        turned = _reversed(x, lengths)
        back, back_trace = self._run(turned, "b")
        both = np.concatenate([ahead, _reversed(back, lengths)], 2)
        return (both @ self.weights["o"] + self.weights["ob"])[:, :, 0], both, trace, turned, back_trace

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6, batch: int = 32, rate: float = 0.01) -> "BlockLabeller":
        """Adam on the logistic loss of every block."""
        means, squares = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step, steps = 0, rounds * -(-len(pages) // batch)
        random = np.random.default_rng(5)
        for _ in range(rounds):
            order = random.permutation(len(pages))
            for first in range(0, len(order), batch):
                chosen = [pages[i] for i in order[first:first + batch]]
                x, lengths = _padded([p[0] for p in chosen])
                y = np.zeros(x.shape[:2], np.float32)
                for n, (_, labels) in enumerate(chosen):
                    y[:len(labels), n] = labels
                score, both, trace, turned, back_trace = self._forward(x, lengths)
                wrong = ((_sigmoid(score) - y) * (np.arange(len(x))[:, None] < lengths) / lengths.sum())[:, :, None].astype(np.float32)
                slope = wrong @ self.weights["o"].T
                h = HIDDEN_UNITS
                grads = {"o": np.einsum("tbh,tbo->ho", both, wrong), "ob": wrong.sum((0, 1))}
                grads |= self._back(x, slope[:, :, :h], trace, "f")
                grads |= self._back(turned, _reversed(slope[:, :, h:], lengths), back_trace, "b")
                step += 1
                speed = rate * (1 - step / steps) + 1e-4
                for k, grad in grads.items():
                    means[k] += 0.1 * (grad - means[k])
                    squares[k] += 0.01 * (grad**2 - squares[k])
                    self.weights[k] -= (speed * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for first in range(0, len(order), 128):
            group = order[first:first + 128]
            x, lengths = _padded([pages[i] for i in group])
            main = self._forward(x, lengths)[0] > 0
            for n, i in enumerate(group):
                out[i] = main[:lengths[n], n]
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), SIZE), np.float32)
    for n, page in enumerate(pages):
        x[:len(page), n] = page
    return x, lengths


def train_labeller(pages: int = 2500, seed: int = 11) -> BlockLabeller:
    """Train on ``pages`` invented pages."""
    random, features, examples = np.random.default_rng(seed), Features(), []
    for _ in range(pages):
        html, labels = made_up_page(random)
        blocks = page_blocks(html)
        if blocks and len(blocks) == len(labels):
            examples.append((features.of(blocks), np.array(labels, np.float32)))
    return BlockLabeller().fit(examples)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html; other columns are ignored.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by line ends in page order.  Null and empty pages, and pages
    without main text, have an empty text.  Repeated rows are read alike.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches):
        features = Features()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                blocks = [page_blocks(html or "") for html in part.column("html").to_pylist()]
                main = shared.value.main_blocks([features.of(b) for b in blocks])
                texts = ["\n".join(text for (_, text, _), kept in zip(b, m) if kept) for b, m in zip(blocks, main)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"), train_labeller())
