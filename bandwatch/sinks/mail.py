"""Handing outbox messages to a mail sender on the executors."""

import smtplib
import ssl
from collections.abc import Callable, Iterator
from contextlib import closing, nullcontext, suppress
from dataclasses import dataclass, fields
from datetime import date
from email.message import EmailMessage

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.messages import is_accepted
from bandwatch.sinks.stores import MESSAGE_KEY

SMTP_ACCEPTED = 250


@dataclass(frozen=True)
class Message:
    alert_key: str
    to_email: str
    from_email: str
    subject: str
    html_content: str
    alert_date: date


# Sends one message and returns the mail service's status code, or raises. A lost task is run again, so a sender may
# see a message twice; it should pass ``alert_key`` and ``to_email`` on as an idempotency key. If it has a ``close``
# method, each task calls that when it is done.
Sender = Callable[[Message], int]


class SmtpSender:
    """Sends through an SMTP relay, over TLS. ``login`` is a user and password.

    Each task's copy connects for its first message and keeps the connection. If that breaks, the next message reopens
    it.
    """

    def __init__(
        self,
        host: str,
        port: int = 587,
        login: tuple[str, str] | None = None,
        timeout: float = 30.0,
    ):
        self.host = host
        self.port = port
        self.login = login
        self.timeout = timeout
        self._relay: smtplib.SMTP | None = None

    def __call__(self, message: Message) -> int:
        mail = EmailMessage()
        mail["From"], mail["To"], mail["Subject"] = (
            message.from_email,
            message.to_email,
            message.subject,
        )
        mail.set_content(message.html_content, subtype="html")
        try:
            if self._relay is None:
                self._relay = smtplib.SMTP(self.host, self.port, timeout=self.timeout)
                self._relay.starttls(context=ssl.create_default_context())
                if self.login:
                    self._relay.login(*self.login)
            self._relay.send_message(mail)
        except smtplib.SMTPRecipientsRefused:
            raise
        except Exception:
            self.close()
            raise
        return SMTP_ACCEPTED

    def close(self) -> None:
        if self._relay is not None:
            relay, self._relay = self._relay, None
            with closing(relay), suppress(OSError):
                relay.quit()


def send_messages(
    messages: DataFrame, sender: Sender, connections: int | None = None
) -> DataFrame:
    """Send each message, carrying on past failures, and give its ``status``, ``status_code`` and ``error_text``.

    Messages leave when the result is computed, so write it in exactly one action. The tasks that read them also send
    them, and are at most ``connections``, by default one per core.
    """

    def attempt(message: Message) -> tuple[int | None, str | None]:
        try:
            return int(sender(message)), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sender) if hasattr(sender, "close") else nullcontext():
            for batch in batches:
                outcomes = [attempt(Message(**row)) for row in batch.to_pylist()]
                yield (
                    batch.select(MESSAGE_KEY)
                    .append_column(
                        "status_code",
                        pa.array([code for code, _ in outcomes], pa.int32()),
                    )
                    .append_column(
                        "error_text",
                        pa.array([error for _, error in outcomes], pa.string()),
                    )
                )

    tasks = connections or messages.sparkSession.sparkContext.defaultParallelism
    outcomes = (
        messages.select(*[field.name for field in fields(Message)])
        .coalesce(tasks)
        .mapInArrow(
            send_batches,
            "alert_key string, to_email string, status_code int, error_text string",
        )
    )
    refusal = F.concat(
        F.lit("refused with status code "), F.col("status_code").cast("string")
    )
    return outcomes.select(
        *MESSAGE_KEY,
        F.when(is_accepted(), "sent").otherwise("failed").alias("status"),
        "status_code",
        F.when(~is_accepted(), F.coalesce("error_text", refusal)).alias("error_text"),
    )
